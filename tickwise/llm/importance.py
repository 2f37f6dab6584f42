"""Choose training text that resembles a target set, by importance resampling.

Two generative models give the probability of each hashed word and word pair: one
learnt from target texts, one from the whole raw corpus. A document's log weight
is the mean log ratio of its n-grams times ``REFERENCE_GRAMS``, so that long and
short documents compete on equal terms. Adding Gumbel noise to the log
weights and keeping the k largest draws k documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored
from tickwise.llm.words import mix, word_slices

BUCKETS = 10_000
MAX_TARGETS = 20_000
REFERENCE_GRAMS = 200
_SALT = np.uint64(0xD6E8FEB86659FD93)


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bucket of each word and word pair, row of each) per slice of a column."""
    for row, hashes, counts in word_slices(texts):
        owner = np.repeat(np.arange(len(counts)), counts)
        same = owner[1:] == owner[:-1]
        pairs = mix(hashes[:-1] * _SALT + hashes[1:])[same]
        buckets = np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)
        yield row, buckets.astype(np.int64), np.concatenate([owner, owner[1:][same]])


def gram_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each of the ``BUCKETS`` n-gram buckets occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in _grams(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    sums = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS)
    for r in sums.collect():
        out[r.bucket] = r.n
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability per bucket, with one count added to each."""
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def importance_weights(
    docs: DataFrame, ratios: np.ndarray, text: str = "text", key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """``key``, ``n_grams``, ``log_weight`` and ``sample_key`` (the log weight plus Gumbel noise) of every text.

    The noise depends on key, text and seed alone, so a repeated task draws the same.
    """
    kind = docs.schema[key].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            weight, grams = np.zeros(n), np.zeros(n, np.int64)
            for row, buckets, owner in _grams(batch.column(1)):
                size = int(owner.max()) + 1 if len(owner) else 0
                weight[row : row + size] += np.bincount(owner, ratios[buckets], size)
                grams[row : row + size] += np.bincount(owner, minlength=size)
            weight *= REFERENCE_GRAMS / np.maximum(grams, 1)
            uniform = (mix(batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)) >> np.uint64(11)) + 0.5
            noise = -np.log(-np.log(uniform / 2.0**53))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(grams), pa.array(weight), pa.array(weight + noise)],
                [key, "n_grams", "log_weight", "sample_key"],
            )

    return docs.select(key, text, F.xxhash64(F.lit(seed), key, text)).mapInArrow(
        weigh, f"`{key}` {kind}, n_grams long, log_weight double, sample_key double"
    )


def top_share(weighted: DataFrame, k: int, by: str = "sample_key") -> float:
    """The k-th largest value of ``by``: found by splitting the value range, without sorting the rows."""
    low, high, n = weighted.agg(F.min(by), F.max(by), F.count(by)).first()
    if not n or k >= n:
        return float("-inf")
    if k <= 0:
        return float("inf")
    above = 0
    while True:
        width = (high - low) / 4096
        if not width or low + width == low:
            return high
        cell = F.least(F.lit(4095), F.floor((F.col(by) - low) / width)).cast("int")
        rows = (
            weighted.where(F.col(by).between(low, high))
            .groupBy(cell.alias("cell"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(by).alias("low"), F.max(by).alias("high"))
            .collect()
        )
        for r in sorted(rows, key=lambda r: -r.cell):
            if above + r.n >= k:
                if above + r.n == k or r.low == r.high:
                    return r.low
                low, high = r.low, r.high
                break
            above += r.n


def resample(
    docs: DataFrame, targets: DataFrame, share: float, text: str = "text", key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Importance weights of all ``docs`` and whether each is ``selected``: a ``share`` of the rows.

    ``targets`` has the keys of target documents; the ``MAX_TARGETS`` first by a hash
    of the key are learnt from. The raw model covers every text. Rows whose noisy
    weights tie at the border are selected together. NULL and empty texts weigh 0
    and are never selected; an empty table gives an empty result.
    """
    chosen = stored(
        targets.select(F.col(key)).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(MAX_TARGETS),
        "targets",
    )
    ratios = log_ratios(gram_counts(docs.join(F.broadcast(chosen), key, "left_semi"), text), gram_counts(docs, text))
    weighted = stored(importance_weights(docs, ratios, text, key, seed), "weights")
    with_text = weighted.where("n_grams > 0")
    border = top_share(with_text, round(share * with_text.count()))
    return weighted.withColumn("selected", (F.col("n_grams") > 0) & (F.col("sample_key") >= F.lit(border)))
