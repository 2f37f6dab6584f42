"""Interleave sources so that every stretch of the stream keeps the target weights.

Each source's rows are cut into blocks. If all sources flowed at once, each at the rate of
its weight, a block would begin and end at certain moments; it may be read from the slot in
which it begins and is due by the one in which it ends. Serving the earliest deadline first
meets every deadline (proportionate fairness), so that a source is never a whole block
ahead of or behind its share. Where a source runs dry, the others flow faster.

There are at most about ``MOST_BLOCKS`` blocks, so that the plan has a bounded size: blocks
hold ``BLOCK_ROWS`` rows, and more only in a stream of over 67 million.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import numbered

MOST_BLOCKS = 1 << 20
BLOCK_ROWS = 64


def _whole(slots: np.ndarray, to: np.ufunc) -> np.ndarray:
    """Slots rounded up or down; what is whole but for the last digits counts as whole."""
    near = np.rint(slots)
    return np.where(np.abs(slots - near) < 1e-6, near, to(slots)).astype(np.int64)


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, np.ndarray]:
    """The slot of every block of each source, from 0 and without gaps.

    Weights count in proportion and must be above 0.
    """
    names = sorted(blocks, key=lambda s: (blocks[s] / weights[s], s))
    n = np.array([blocks[s] for s in names], np.int64)
    rate = np.array([weights[s] for s in names], float)
    # time runs so that a source of weight w ends a block each 1 / w; the first to end comes first
    dry = np.concatenate([[0.0], n / rate])
    flowing = np.cumsum(rate[::-1])[::-1]
    reached = np.concatenate([[0.0], np.cumsum(np.diff(dry) * flowing)])
    source = np.repeat(np.arange(len(names)), n)
    number = np.arange(len(source)) - np.repeat(np.cumsum(n) - n, n)
    released = _whole(np.interp(number / rate[source], dry, reached), np.floor)
    due = _whole(np.interp((number + 1) / rate[source], dry, reached), np.ceil)
    order = np.argsort(released, kind="stable")
    waiting = list(zip(due[order].tolist(), order.tolist(), strict=True))
    starts = np.searchsorted(released[order], np.arange(len(order) + 1), "right").tolist()
    slots, ready, at = np.zeros(len(order), np.int64), [], 0
    for slot in range(len(order)):
        until = max(starts[slot], at + (not ready))
        for block in waiting[at:until]:
            heapq.heappush(ready, block)
        at = until
        slots[heapq.heappop(ready)[1]] = slot
    return dict(zip(names, np.split(slots, np.cumsum(n)[:-1]), strict=True)) if names else {}


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    source: str = "source",
    key: str = "doc_id",
    smoothing: float = 0.5,
) -> DataFrame:
    """``docs`` with each row's place in the mixed stream: ``block``, ``slot`` and ``position``.

    ``weights`` gives each source's share; a source it does not name counts with the
    smallest weight given, and a weight of 0 keeps a source back until the others run dry. Without ``weights`` a source weighs its row count to the
    power ``smoothing``. All rows stay: a source that runs out leaves its share to
    the others. Within a source, rows stand in the order of a hash of their key.
    ``position`` orders the stream and has gaps only behind a source's last block.
    A NULL source is a source of its own, repeated rows keep a place each, and an
    empty table gives an empty result. Columns of the input named like the new
    ones are replaced. The sources must be few enough for a list of weights.
    """
    columns = [c for c in docs.columns if c not in ("block", "slot", "position")]
    label = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = numbered(
        docs.select(
            *columns,
            label.alias("_label"),
            F.xxhash64(key).alias("_shuffled"),
            F.monotonically_increasing_id().alias("_tie"),
        ),
        [F.col("_label"), F.col("_shuffled"), F.col("_tie")],
        "_rank",
    )
    sizes = {
        r._label: (r.first_rank, r.n)
        for r in rows.groupBy("_label").agg(F.min("_rank").alias("first_rank"), F.count(F.lit(1)).alias("n")).collect()
    }
    named = {f"={s}": w for s, w in weights.items()} if weights else {s: n**smoothing for s, (_, n) in sizes.items()}
    least = min((w for w in named.values() if w > 0), default=1.0)
    named = {s: w if w > 0 else least / 1e6 for s, w in named.items()}
    block_rows = max(BLOCK_ROWS, -(-sum(n for _, n in sizes.values()) // MOST_BLOCKS))
    slots = schedule({s: -(-n // block_rows) for s, (_, n) in sizes.items()}, {s: named.get(s, least) for s in sizes})
    plan = docs.sparkSession.createDataFrame(
        [(s, first, slots[s].tolist()) for s, (first, _) in sizes.items()],
        "_label string, _first long, _slots array<long>",
    )
    rank = F.col("_rank") - F.col("_first")
    placed = rows.join(F.broadcast(plan), "_label").withColumn("block", F.floor(rank / block_rows))
    return placed.withColumn("slot", F.get("_slots", F.col("block").cast("int"))).select(
        *columns, "block", "slot", (F.col("slot") * block_rows + rank % block_rows).alias("position")
    )


def in_stream_order(mixed: DataFrame) -> DataFrame:
    """``mixed`` sorted by ``position``, so that files written from it hold the stream in order."""
    return mixed.repartitionByRange("position").sortWithinPartitions("position")


#: Columns that :func:`with_stored_order` adds, in the order to sort by.
STORED_ORDER = ("_digits", "_file", "_row")


def with_stored_order(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet, with each row's place there: its file and its row in the file.

    Part numbers in file names have five digits and more where there are more files, so
    shorter names come first.
    """
    name = F.col("_metadata.file_name")
    return docs.select("*", F.length(name).alias("_digits"), name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
