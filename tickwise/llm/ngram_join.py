"""Join documents whose sets of word n-grams have a Jaccard similarity above a limit.

Equal sets are one. A set linked with another must share all but a few of its
n-grams with it, so sets with too many n-grams of their own are out early, and the
rarest n-grams of the rest lead to groups that may hold links. Inside a group, sets
in a common order form a prefix tree that is searched for links.

Long sets are compared at first by a fixed part of all n-grams, chosen by hash. Two
linked sets can only miss each other there if both have few n-grams in that part;
such sets are compared by all their n-grams too, so that no link is lost. Found links
are exact: the prefix tree holds whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.prefix_tree import connect
from tickwise.llm.tables import stored
from tickwise.llm.words import in_pieces, mix, shingle_sets, word_slices

LONG_SET = 160
PART = 0.4
BUCKET_ROWS = 512
BLOCK_SETS = 4096
_SALT = np.uint64(0xA0761D6478BD642F)


def _set_id(tokens: np.ndarray) -> int:
    """Hash of a whole set."""
    folded = mix(np.array([mix(tokens + _SALT).sum(), np.bitwise_xor.reduce(mix(tokens ^ _SALT)), len(tokens)], np.uint64))
    return int(mix(folded * np.array([1, 3, 5], np.uint64)).sum().astype(np.int64))


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, hashes, counts in word_slices(texts):
        yield from shingle_sets(hashes, counts, width)


def _views(tokens: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """The n-grams by which a set looks for others: all of a short set, a part of a long one's.

    Sets around the border do both, so that a short and a long set linked with each other
    meet. So do long sets with no more n-grams in the part than a linked set can lack.
    """
    part = tokens[: np.searchsorted(tokens, np.uint64(int(PART * 2**64))) if len(tokens) >= LONG_SET else 0]
    if len(tokens) * percent < LONG_SET * 100 or len(part) <= _spare(len(tokens), percent):
        yield tokens ^ _SALT
    if len(part):
        yield part


def _spare(size: int, percent: int) -> int:
    """How many of its n-grams a set can lack in another and still be linked with it."""
    return size * (100 - percent) // 100


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end."""
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]]))


# slack: n-grams the set can lack in a linked one, less those by which it looks for others
_ENTRY = np.dtype([("token", "<u8"), ("set", "<i8"), ("slack", "<i4")])
_SPREAD = np.dtype([*_ENTRY.descr, ("spread", "<u4")])


def _members(docs: DataFrame, width: int, text: str, key: str) -> DataFrame:
    """One row per document with the id and size of its set."""
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 1):
            found = [(_set_id(tokens), len(tokens)) for tokens in _sets(batch.column(1), width)]
            ids, sizes = (pa.array(column, pa.int64()) for column in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), ids, sizes], [key, "text_hash", "set_id", "n_shingles"]
            )

    return docs.select(key, text, F.xxhash64(text)).mapInArrow(
        scan, f"`{key}` {kind}, text_hash long, set_id long, n_shingles long"
    )


def _entries(docs: DataFrame, width: int, percent: int, buckets: int, text: str) -> DataFrame:
    """The n-grams by which sets look for others, in blobs per hash bucket."""
    schema = pa.schema([("bucket", pa.int32()), ("entries", pa.binary())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 0):
            seen, parts = set(), [np.zeros(0, _ENTRY)]
            for tokens in _sets(batch.column(0), width):
                own = _set_id(tokens)
                if len(tokens) and own not in seen:
                    seen.add(own)
                    for view in _views(tokens, percent):
                        part = np.zeros(len(view), _ENTRY)
                        part["token"], part["set"] = view, own
                        part["slack"] = _spare(len(tokens), percent) - len(view)
                        parts.append(part)
            entries = np.concatenate(parts)
            yield pa.RecordBatch.from_pandas(_blobs(entries, entries["token"], buckets), schema, preserve_index=False)

    return docs.select(text).mapInArrow(scan, "bucket int, entries binary")


def _blobs(entries: np.ndarray, by: np.ndarray, buckets: int) -> pd.DataFrame:
    """``entries`` dealt to buckets by the hash of ``by``, one row per bucket that has any."""
    bucket = (mix(by.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    entries, bucket = entries[order], bucket[order]
    runs = _runs(bucket) if len(bucket) else np.zeros(1, int)
    blobs = [entries[a:b].tobytes() for a, b in zip(runs, runs[1:], strict=False)]
    return pd.DataFrame({"bucket": bucket[runs[:-1]], "entries": pd.Series(blobs, dtype=object)})


def _shared(rows: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Of one bucket, the n-grams that several sets have, dealt anew by set."""
    entries = np.concatenate([np.frombuffer(b, _ENTRY) for b in rows["entries"]])
    entries = entries[np.lexsort((entries["set"], entries["token"]))]
    same = (entries["token"][1:] == entries["token"][:-1]) & (entries["set"][1:] == entries["set"][:-1])
    entries = entries[np.concatenate([[True], ~same])]
    runs = _runs(entries["token"])
    spread = np.repeat(np.diff(runs), np.diff(runs))
    shared = np.zeros((spread > 1).sum(), _SPREAD)
    for name in _ENTRY.names:
        shared[name] = entries[name][spread > 1]
    shared["spread"] = spread[spread > 1]
    return _blobs(shared, shared["set"], buckets)


def _leads(rows: pd.DataFrame) -> pd.DataFrame:
    """The rarest n-grams of each set that could be linked: linked sets have one of them in common.

    A set's own n-grams come first in that order. If they are more than a linked
    set can lack, nothing is left.
    """
    entries = np.concatenate([np.frombuffer(b, _SPREAD) for b in rows["entries"]])
    entries = entries[np.lexsort((entries["token"], entries["spread"], entries["slack"], entries["set"]))]
    view = entries["set"] * 31 + entries["slack"]
    runs = _runs(view)
    shared = np.repeat(np.diff(runs), np.diff(runs))
    place = np.arange(len(entries)) - np.repeat(runs[:-1], np.diff(runs))
    entries = entries[place - shared <= entries["slack"]]
    return pd.DataFrame({"token": entries["token"].astype(np.int64), "set_id": entries["set"]})


def _tree_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Each set of one task with the smallest set that links lead to inside its block pair.

    Chains of links are followed here, so that few passes over the whole graph remain.
    """
    a, b = [], []
    for _, cell in rows.groupby(["cluster", "low", "high"], sort=False):
        cell = cell.drop_duplicates("set_id").sort_values("set_id")
        ids = cell["set_id"].to_numpy()
        group = np.arange(len(ids))
        for i, j in connect([np.frombuffer(t, np.uint64) for t in cell["tokens"]], percent):
            low, high = sorted((group[i], group[j]))
            group[group == high] = low
        linked = group != np.arange(len(ids))
        a.append(ids[linked])
        b.append(ids[group[linked]])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def _whole_sets(docs: DataFrame, width: int, text: str) -> DataFrame:
    """``set_id`` and all n-grams (sorted, 8 bytes each) of every text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 0):
            found = {_set_id(t): t.tobytes() for t in _sets(batch.column(0), width)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["set_id", "tokens"]
            )

    return docs.select(text).mapInArrow(build, "set_id long, tokens binary")


def link_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    A document's set holds its distinct runs of ``width`` words, or all its words if
    they are fewer. Documents are linked if 100 * intersection >= ``percent`` * union
    of their sets; ``component_id`` is the smallest key that links lead to. Texts that
    are NULL or have no word are linked with nothing and keep their own key. Rows
    with a NULL key link others but lend no id; repeated rows stay. An empty table
    gives an empty result.
    """
    buckets = max(16, docs.count() // BUCKET_ROWS)
    members = stored(_members(docs, width, text, key), "set-members")
    by_set = (
        _entries(docs, width, percent, buckets, text)
        .groupBy("bucket")
        .applyInPandas(lambda rows: _shared(rows, buckets), "bucket int, entries binary")
    )
    leads = stored(
        by_set.groupBy("bucket").applyInPandas(_leads, "token long, set_id long"), "leads"
    )
    first = leads.groupBy("token").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a <> last")
    clusters = stored(
        components(leads.join(first, "token").select("a", F.col("set_id").alias("b"))).select(
            F.col("node").alias("set_id"), F.col("root").alias("cluster")
        ),
        "clusters",
    )
    links = stored(_cluster_links(docs, members, clusters, width, percent, text), "set-links")
    roots = components(links).select(F.col("node").alias("set_id"), "root")
    named = members.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.where("n_shingles > 0").groupBy("root").agg(F.min(key).alias("component_id"))
    return named.join(smallest, "root", "left").select(
        key,
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"),
    )


def _cluster_links(
    docs: DataFrame, members: DataFrame, clusters: DataFrame, width: int, percent: int, text: str
) -> DataFrame:
    """Links found by prefix trees; a large group is cut into blocks, and each pair of blocks gets a tree."""
    texts = members.groupBy("set_id").agg(F.min("text_hash").alias("text_hash")).join(clusters, "set_id", "left_semi")
    wanted = docs.withColumn("_hash", F.xxhash64(text)).join(
        texts.select(F.col("text_hash").alias("_hash")), "_hash", "left_semi"
    )
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    tasks = max(8, clusters.count() // 1024)
    placed = (
        _whole_sets(wanted, width, text)
        .join(clusters.join(blocks, "cluster"), "set_id")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or other <> block")
        .select("set_id", "tokens", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return (
        placed.groupBy(F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(tasks)).alias("task"))
        .applyInPandas(lambda rows: _tree_links(rows, percent), "a long, b long")
    )
