"""Hierarchical Pitman-Yor language model, learnt and applied where the words are.

A word follows a context. Each context is a restaurant whose customers are the words
seen after it and whose tables are served by the parent restaurant, shared by all
contexts; the parent in turn draws from even chances over the known words and one
unknown. Contexts are the previous word's hash class (``CONTEXTS`` of them), so the
totals per context stay small at any corpus size while the counts grow with it.

Words are dealt to tasks by hash, so that one task has a word's counts in all
contexts. Gibbs passes seat the customers anew, given the other restaurants' tables;
a few rounds settle the totals that tasks share. Texts are scored by sending their
tokens to the tasks that hold the words, several for a frequent word; probabilities are averaged
over samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored
from tickwise.llm.words import in_pieces, mix, word_slices

CONTEXTS = 1 << 16
ROUNDS = 2
SWEEPS = 2
SAMPLES = 3
STRENGTH = 5.0
BUCKET_ROWS = 2048
GROUP_TOKENS = 2_000_000
_END = np.uint64(0x2545F4914F6CDD1D)
_ONE_BY_ONE = 16
_MANY = 64.0
_PIECE = 8 << 20
_SUMS = np.dtype([("text", "<u4"), ("base", "<f8"), ("score", "<f4"), ("known", "<u4")])


class Totals(NamedTuple):
    """What tasks share: counts and tables per context, and the parent's customers and tables."""

    tokens: int
    types: int
    discount: float
    customers: np.ndarray
    tables: np.ndarray
    parent_customers: float
    parent_tables: float


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, context class and row of every token; each text closes with an end token."""
    words, rows = [], []
    for first, hashes, counts in word_slices(texts):
        ends = np.cumsum(counts)
        words.append(np.insert(hashes, ends, _END))
        rows.append(np.repeat(np.arange(first, first + len(counts)), counts + 1))
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint16), np.zeros(0, np.int64)
    word, row = np.concatenate(words), np.concatenate(rows)
    before = np.concatenate([[_END], word[:-1]])
    return word, (mix(before + _END) % np.uint64(CONTEXTS)).astype(np.uint16), row


def _bucket(word: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(word) % np.uint64(buckets)).astype(np.int32)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours start."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _pairs(word: np.ndarray, context: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (word, context) pairs in order, and their summed weights."""
    order = np.lexsort((context, word))
    word, context, weight = word[order], context[order], weight[order]
    first = np.union1d(_starts(word), _starts(context))
    return word[first], context[first], np.add.reduceat(weight, first) if len(first) else weight


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that customers of one dish take in a restaurant, sampled.

    ``pull`` weighs a new table. The first customers are seated one by one; later ones
    in jumps to the next new table; where tables are many, their number is drawn at once.
    """
    tables = np.ones(len(customers))
    at = np.flatnonzero(customers > 1)
    for seated in range(1, _ONE_BY_ONE):
        at = at[customers[at] > seated]
        if not len(at):
            return tables
        new = pull[at] / (pull[at] + seated - discount * tables[at])
        tables[at] += rng.random(len(at)) < new
    at = at[customers[at] > _ONE_BY_ONE]
    many = at[pull[at] > _MANY]
    expected = pull[many] * np.log((pull[many] + customers[many]) / (pull[many] + _ONE_BY_ONE))
    drawn = np.rint(rng.normal(expected, np.sqrt(expected)))
    tables[many] = np.clip(tables[many] + drawn, tables[many], customers[many])
    at = at[pull[at] <= _MANY]
    seated = np.full(len(at), float(_ONE_BY_ONE))
    while len(at):
        base = discount * tables[at] + 0.5
        with np.errstate(over="ignore"):
            seated = np.ceil(base + (seated - base) * rng.random(len(at)) ** (-1 / pull[at]))
        more = seated <= customers[at]
        at, seated = at[more], seated[more]
        tables[at] += 1
    return tables


def _parent(word_starts: np.ndarray, tables: np.ndarray, totals: Totals) -> np.ndarray:
    """The parent's probability of each word; each word there has one table."""
    served = np.add.reduceat(tables, word_starts) if len(word_starts) else tables
    return (served - totals.discount) / (STRENGTH + totals.parent_customers) + _unseen(totals)


def _unseen(totals: Totals) -> float:
    """The parent's probability of a word that it does not serve."""
    fresh = (STRENGTH + totals.discount * totals.parent_tables) / (totals.types + 1)
    return fresh / (STRENGTH + totals.parent_customers)


def _samples(
    word: np.ndarray, context: np.ndarray, count: np.ndarray, totals: Totals, keep: int, seed: int
) -> Iterator[np.ndarray]:
    """Tables per pair after the first sweeps, ``keep`` times; equal arguments give equal tables."""
    rng, first = np.random.default_rng(seed), _starts(word)
    sizes = np.diff(np.append(first, len(word)))
    tables = np.ones(len(word))
    fresh = STRENGTH + totals.discount * totals.tables[context]
    for sweep in range(1, SWEEPS + keep):
        tables = seat(count, fresh * np.repeat(_parent(first, tables, totals), sizes), totals.discount, rng)
        if sweep >= SWEEPS:
            yield tables


def _blob_frame(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Rows of one bucket each with the columns' values as bytes; ``bucket`` is sorted."""
    first = _starts(bucket)
    last = np.append(first[1:], len(bucket))
    blobs = [pa.array([v[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary()) for v in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(bucket[first], pa.int32()), *blobs], ["bucket", *columns])


def _joined(blobs: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(b, kind) for b in blobs]) if len(blobs) else np.zeros(0, kind)


def _counts(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """Counts of all (word, context) pairs, one row per bucket of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 0, _PIECE):
            word, context, _ = _tokens(batch.column(0))
            word, context, n = _pairs(word, context, np.ones(len(word), np.int64))
            bucket = _bucket(word, buckets)
            order = np.argsort(bucket, kind="stable")
            word = word[order]
            # a word stands once, with the number of its contexts
            first = _starts(word)
            runs = np.zeros(len(word), np.uint32)
            runs[first] = np.diff(np.append(first, len(word)))
            wide = _blob_frame(bucket[order], {"context": context[order], "n": n[order].astype(np.uint32)})
            narrow = _blob_frame(bucket[order][first], {"word": word[first], "runs": runs[first]})
            yield pa.RecordBatch.from_arrays([*wide.columns, *narrow.columns[1:]], ["bucket", "context", "n", "word", "runs"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        word = np.repeat(_joined(rows["word"], np.uint64), _joined(rows["runs"], np.uint32))
        word, context, n = _pairs(word, _joined(rows["context"], np.uint16), _joined(rows["n"], np.uint32).astype(np.int64))
        first = _starts(word)
        runs = np.diff(np.append(first, len(word))).astype(np.uint32)
        return pd.DataFrame(
            {
                "bucket": rows["bucket"].iloc[:1],
                "context": [context.tobytes()],
                "n": [n.tobytes()],
                "word": [word[first].tobytes()],
                "runs": [runs.tobytes()],
                "tokens": [n.sum()],
            }
        )

    kind = "bucket int, context binary, n binary, word binary, runs binary"
    return docs.select(text).mapInArrow(count, kind).groupBy("bucket").applyInPandas(merge, f"{kind}, tokens long")


def _summed(counts: DataFrame, totals: Totals | None, keep: int = 1) -> list[Totals]:
    """Totals over all buckets: of the counts alone at first, then of each of ``keep`` new seatings."""

    def total(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        figures, customers, tables = np.zeros(4 + keep), np.zeros(CONTEXTS), np.zeros((keep, CONTEXTS))
        for frame in frames:
            for row in frame.itertuples():
                word = np.repeat(np.frombuffer(row.word, np.uint64), np.frombuffer(row.runs, np.uint32))
                context, n = np.frombuffer(row.context, np.uint16), np.frombuffer(row.n, np.int64)
                figures[:4] += [n.sum(), len(_starts(word)), (n == 1).sum(), (n == 2).sum()]
                customers += np.bincount(context, n, CONTEXTS)
                seatings = _samples(word, context, n, totals, keep, row.bucket) if totals else [np.ones(len(n))]
                for k, seated in enumerate(seatings):
                    figures[4 + k] += seated.sum()
                    tables[k] += np.bincount(context, seated, CONTEXTS)
        values = np.concatenate([figures, customers, tables.ravel()])
        yield pd.DataFrame({"place": np.arange(len(values)), "value": values})

    sums = np.zeros(4 + keep + (1 + keep) * CONTEXTS)
    for place, value in counts.mapInPandas(total, "place int, value double").groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    tokens, types, once, twice = sums[:4]
    discount = totals.discount if totals else min(0.95, max(0.05, once / max(once + 2 * twice, 1)))
    customers, *tables = sums[4 + keep :].reshape(1 + keep, CONTEXTS)
    return [
        Totals(int(tokens), int(types), discount, customers, seated, served, types)
        for seated, served in zip(tables, sums[4 : 4 + keep], strict=True)
    ]


def chances(
    word: np.ndarray, context: np.ndarray, n: np.ndarray, before: Totals, seatings: list[Totals], seed: int
) -> np.ndarray:
    """Probability of each word in its context, averaged over the seatings that have these totals.

    Pairs are sorted by word and hold all contexts in which a word was learnt; ``n`` is 0 for
    others. The tables of a seating are drawn again, from the same seed, rather than kept,
    so that they and the totals are of one sample and the chances in a context add up to 1.
    """
    first = _starts(word)
    in_word = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))
    known = np.flatnonzero(n)
    starts = _starts(word[known])
    out = np.zeros(len(word))
    again = _samples(word[known], context[known], n[known], before, len(seatings), seed)
    for tables, totals in zip(again, seatings, strict=True):
        by_word = np.full(len(first), _unseen(totals))
        by_word[in_word[known[starts]]] = _parent(starts, tables, totals)
        below = STRENGTH + totals.customers[context]
        out += (STRENGTH + totals.discount * totals.tables[context]) / below * by_word[in_word]
        out[known] += (n[known] - totals.discount * tables) / below[known]
    return out / len(seatings)


def _score_bucket(rows: pd.DataFrame, counts: pd.DataFrame, before: Totals, seatings: list[Totals]) -> pd.DataFrame:
    """Sums of log probabilities of a bucket's tokens, or a part of them, for the texts that have any, per batch of texts."""
    if rows.empty:
        return pd.DataFrame({"batch": [], "sums": []})
    word = np.repeat(_joined(rows["word"], np.uint64), _joined(rows["runs"], np.uint32))
    context, text = _joined(rows["context"], np.uint16), _joined(rows["place"], np.uint32)
    sizes = [len(b) // 2 for b in rows["context"]]
    # what was learnt stands behind the tokens, so that both fall into the same pairs
    learnt = _joined(counts["n"], np.int64)
    weight = np.concatenate([np.zeros(len(word), np.int64), learnt])
    word = np.concatenate([word, np.repeat(_joined(counts["word"], np.uint64), _joined(counts["runs"], np.uint32))])
    context = np.concatenate([context, _joined(counts["context"], np.uint16)])
    order = np.lexsort((context, word))
    s_word, s_context = word[order], context[order]
    first = np.union1d(_starts(s_word), _starts(s_context)).astype(np.int64)
    pair = np.zeros(len(word), np.int32)
    pair[order] = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(np.append(first, len(word))))
    n = np.add.reduceat(weight[order], first)
    p_word, p_context = s_word[first], s_context[first]
    del word, context, weight, order, s_word, s_context  # one number per token each
    word_first = _starts(p_word)
    in_word = np.repeat(np.arange(len(word_first)), np.diff(np.append(word_first, len(p_word))))
    c = np.add.reduceat(n, word_first)[in_word]
    score = np.log10(chances(p_word, p_context, n, before, seatings, int(rows["bucket"].iloc[0])))
    base = np.log10((c + 1) / (before.tokens + before.types + 1))
    out, at = [], 0
    for size in sizes:
        own, place = pair[at : at + size], text[at : at + size]
        found = np.flatnonzero(np.bincount(place))
        sums = np.zeros(len(found), _SUMS)
        sums["text"] = found
        for name, values in (("base", base), ("score", score), ("known", c > 0)):
            sums[name] = np.bincount(place, values[own])[found]
        out.append(sums.tobytes())
        at += size
    return pd.DataFrame({"batch": rows["batch"], "sums": out})


def score_texts(docs: DataFrame, learn: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Log10 probability of every whole text under a model of the texts for which ``learn`` holds.

    Returns ``key``, ``learnt``, ``n_tokens`` (words and the end), ``n_known`` (tokens that
    occur in the learnt texts), ``train_tokens``, ``base_score`` (add-one unigram model) and
    ``score``. NULL texts count as empty: an end token alone. Repeated rows are
    scored each, and count each. An empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learnt"))
    buckets = max(12, rows.count() // BUCKET_ROWS)
    counts = stored(_counts(rows.where("learnt"), "text", buckets), "word-counts")
    (totals,) = _summed(counts, None)
    for _ in range(ROUNDS - 1):
        (totals,) = _summed(counts, totals)
    # a few numbers per context class, at any size of the corpus
    shared = docs.sparkSession.sparkContext.broadcast((totals, _summed(counts, totals, SAMPLES)))
    kind = docs.schema[key].dataType
    # frequent words fill their buckets; there is at most one large bucket for GROUP_TOKENS tokens
    size = F.ceil(F.col("tokens") / GROUP_TOKENS).cast("int")
    parts = dict(counts.select("bucket", size).where(F.col("tokens") > GROUP_TOKENS).collect())
    names = ["bucket", "part", "batch", "context", "place", "word", "runs"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(in_pieces(batches, 1, _PIECE)):
            word, context, row = _tokens(batch.column(1))
            bucket = _bucket(word, buckets)
            order = np.lexsort((word, bucket))
            word, bucket = word[order], bucket[order]
            first = _starts(word)
            runs = np.diff(np.append(first, len(word))).astype(np.uint32)
            wide = _blob_frame(bucket, {"context": context[order], "place": row[order].astype(np.uint32)})
            narrow = _blob_frame(bucket[first], {"word": word[first], "runs": runs})
            own = pa.array(np.full(wide.num_rows, part << 32 | number), pa.int64())
            # a batch's tokens of a large bucket go to one of its parts
            share = pa.array([(part + number) % parts.get(b, 1) for b in wide.column(0).to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([wide.column(0), share, own, *wide.columns[1:], *narrow.columns[1:]], names)

    def list_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(in_pieces(batches, 1, _PIECE)):
            n = batch.num_rows
            sizes = np.zeros(n, np.int64)
            for first, _, c in word_slices(batch.column(1)):
                sizes[first : first + len(c)] = c + 1
            own, at = pa.array(np.full(n, part << 32 | number), pa.int64()), pa.array(np.arange(n), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [own, at, batch.column(0), batch.column(2), pa.array(sizes)], ["batch", "at", "key", "learnt", "n_tokens"]
            )

    sums = (
        rows.mapInArrow(spread, "bucket int, part int, batch long, context binary, place binary, word binary, runs binary")
        .groupBy("bucket", "part")
        .cogroup(
            counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(size, F.lit(1)) - 1))).groupBy("bucket", "part")
        )
        .applyInPandas(lambda tokens, learnt: _score_bucket(tokens, learnt, *shared.value), "batch long, sums binary")
    )
    texts = rows.mapInArrow(list_texts, f"batch long, at int, key {kind.simpleString()}, learnt boolean, n_tokens long")

    def gather(own: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("at", ignore_index=True)
        total = {name: np.zeros(len(own)) for name in ("base", "score", "known")}
        for blob in parts["sums"]:
            sums = np.frombuffer(blob, _SUMS)
            for name, values in total.items():
                values[sums["text"]] += sums[name]
        return pd.DataFrame(
            {
                key: own["key"],
                "learnt": own["learnt"],
                "n_tokens": own["n_tokens"],
                "n_known": total["known"].astype(np.int64),
                "train_tokens": totals.tokens,
                "base_score": total["base"],
                "score": total["score"],
            }
        )

    return (
        texts.groupBy("batch")
        .cogroup(sums.groupBy("batch"))
        .applyInPandas(
            gather,
            f"`{key}` {kind.simpleString()}, learnt boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
    )
