"""Exact top-k search by inner product with MaxScore pruning.

Each vector component is a term. Per shard, the largest score any vector can gain
from a term bounds that term; a query's terms of least bound, which together
cannot lift a vector over the query's current k-th score, are non-essential. The
postings of the essential terms are traversed in full; the other terms are
probed, largest bound first, only for vectors that can still compete. The results
of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import stored

SHARD_ROWS = 8192
QUERY_ROWS = 8192
_BLOCK = 256
_PROBED_AT_ONCE = 8


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        border = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= border)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector id, score) of each query's k best vectors of one shard, itself left out.

    Components are whole numbers in float64, whose products and sums are exact below 2**53.
    """
    top, bottom = vectors.max(0), vectors.min(0)
    postings = np.ascontiguousarray(vectors.T)
    found_q, found_v, found_s = [], [], []
    pilot = vectors[: min(len(vectors), 16 * k)]
    pilot_ids = ids[: len(pilot)]
    for begin in range(0, len(queries), _BLOCK):
        block, block_ids = queries[begin : begin + _BLOCK], query_ids[begin : begin + _BLOCK]
        bounds = np.maximum(block * top, block * bottom)
        first = block @ pilot.T
        first[block_ids[:, None] == pilot_ids[None, :]] = -np.inf
        enough = first.shape[1] > k
        floor = np.partition(first, first.shape[1] - k, 1)[:, first.shape[1] - k] if enough else np.full(len(block), -np.inf)
        order = np.argsort(bounds, 1)
        reach = np.cumsum(np.take_along_axis(bounds, order, 1), 1)
        # terms of least bound whose joint bound, with nothing from the others, stays under the floor
        spare = (np.maximum.accumulate(reach, 1) < floor[:, None]).sum(1)
        essential = np.ones(block.shape, bool)
        np.put_along_axis(essential, order, np.arange(block.shape[1])[None, :] >= spare[:, None], 1)
        partial = np.where(essential, block, 0.0) @ postings
        for q in range(len(block)):
            rest = order[q, : spare[q]][::-1]
            left = float(bounds[q, rest].sum())
            alive = np.flatnonzero(partial[q] + left >= floor[q])
            scores = partial[q, alive]
            for at in range(0, len(rest), _PROBED_AT_ONCE):
                terms = rest[at : at + _PROBED_AT_ONCE]
                scores = scores + block[q, terms] @ postings[np.ix_(terms, alive)]
                left -= float(bounds[q, terms].sum())
                keep = scores + left >= floor[q]
                alive, scores = alive[keep], scores[keep]
            other = ids[alive] != block_ids[q]
            alive, scores = alive[other], scores[other]
            best = _best(scores, ids[alive], k)
            found_q.append(np.full(len(best), block_ids[q]))
            found_v.append(ids[alive[best]])
            found_s.append(scores[best])
    return np.concatenate(found_q), np.concatenate(found_v), np.concatenate(found_s)


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k highest inner products of every query row with all other rows.

    ``vector`` holds whole numbers, as many in each row. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores rank by smaller id, and a query
    with fewer than k other rows gets them all. Rows with a NULL key or vector take
    no part, rows repeated exactly count once, and rows that share a query's key
    are never its results. An empty table gives an empty result.
    """
    rows = stored(
        vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
        .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
        .dropDuplicates(["id", "vector"]),
        "vectors",
    )
    total, asking = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("asks").cast("int")), F.lit(0))).first()
    shards, groups = max(1, -(-total // SHARD_ROWS)), max(1, -(-asking // QUERY_ROWS))
    mixed = F.xxhash64("id", "vector")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = rows.select("id", "vector", F.pmod(mixed, F.lit(shards)).cast("int").alias("shard"), every(groups).alias("group"))
    queries = rows.where("asks").select(
        "id", "vector", F.pmod(mixed, F.lit(groups)).cast("int").alias("group"), every(shards).alias("shard")
    )

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("id")
        found = search_shard(
            held["id"].to_numpy(), np.stack(held["vector"]), asked["id"].to_numpy(), np.stack(asked["vector"]), k
        )
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = (
        searched.groupBy("shard", "group")
        .cogroup(queries.groupBy("shard", "group"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        found.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
    )


def scaled_vectors(embeddings: DataFrame, scale: float = 64.0, vector: str = "embedding") -> DataFrame:
    """``embeddings`` with ``vector`` as floor(scale * x) per component, NULL if any is NULL, NaN or infinite."""
    body = F.col(vector)
    sound = F.forall(body, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(body, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.withColumn("vector", F.when(sound, whole))
