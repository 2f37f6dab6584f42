"""Pack documents into training sequences of several permitted lengths.

Variable-capacity best fit, longest pieces first: a piece goes into the open bin
it fills best; if none has room, a new bin is opened. At the end every bin shrinks
to the cheapest permitted length that holds its contents. Small bins are cheap but
leave room unused, large ones fill well but cost more, so each permitted length is
tried as the size to open, and the packing of least total cost is kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import numbered, stored
from tickwise.llm.words import word_counts

#: Cost of a training sequence by length: its tokens, plus attention that grows with the square.
DEFAULT_COSTS = {n: n * (1 + n / 32768) for n in (512, 1024, 2048, 4096, 8192)}
GROUP_PIECES = 20_000


def _packed(sizes: np.ndarray, order: np.ndarray, opened: list[int]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of each piece and the tokens in each bin; ``opened`` is the new bin's length by piece size."""
    room: list[list[int]] = [[] for _ in range(len(opened))]
    free = 0  # bit r is set if a bin has r tokens of room
    filled: list[int] = []
    capacity: list[int] = []
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in order:
        size = int(sizes[i])
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            chosen = len(filled)
            filled.append(0)
            capacity.append(opened[size])
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += size
        left = capacity[chosen] - filled[chosen]
        if left:
            room[left].append(chosen)
            free |= 1 << left
    return bins, offsets, filled


def best_fit(sizes: np.ndarray, costs: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each piece, and the final length of each bin, at the least cost found."""
    lengths = sorted(costs)
    cheapest = np.array([min((n for n in lengths if n >= size), key=lambda n: (costs[n], n)) for size in range(lengths[-1] + 1)])
    order = np.argsort(-sizes, kind="stable")
    best, least = None, np.inf
    for usual in lengths:
        opened = [next(n for n in lengths if n >= max(size, usual)) for size in range(lengths[-1] + 1)]
        bins, offsets, filled = _packed(sizes, order, opened)
        final = cheapest[np.array(filled, np.int64)]
        cost = sum(costs[n] * k for n, k in zip(*np.unique(final, return_counts=True), strict=True))
        if cost < least:
            best, least = (bins, offsets, final), cost
    return best


def token_counts(docs: DataFrame, text: str = "text", key: str = "doc_id", order: Sequence[str] = ()) -> DataFrame:
    """``key``, ``n_tokens`` (the words of each whole text, and one end token) and the columns named in ``order``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array(word_counts(batch.column(1)) + 1, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, *batch.columns[2:]], [key, "n_tokens", *order])

    kinds = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in order)
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text, *order).mapInArrow(count, f"`{key}` {kind}, n_tokens long{kinds}")


def pack_sequences(
    sizes: DataFrame,
    costs: dict[int, float] = DEFAULT_COSTS,
    key: str = "doc_id",
    tokens: str = "n_tokens",
    order: Sequence[str] = (),
) -> DataFrame:
    """Where each document goes: one row per piece of a document.

    Documents longer than the largest permitted length are cut into pieces of
    that length and a rest. Pieces are dealt by a hash into groups of about
    ``GROUP_PIECES`` that are packed independently, so no task holds more however
    large the corpus is. With ``order``, columns that give each row its place in a
    stream, groups are consecutive runs of that stream instead and numbered along it,
    so that each group keeps the stream's mix. Columns: ``key``, ``piece`` (from 0), ``n_tokens`` of the
    piece, ``pack_group``, ``bin`` (within the group), ``bin_offset`` and
    ``bin_length``. Rows with a NULL or non-positive size take no room and are
    left out; repeated keys are packed once per row. An empty table gives an
    empty result.
    """
    longest = max(costs)
    pieces = stored(
        sizes.where(F.col(tokens) > 0)
        .select(
            F.col(key),
            F.col(tokens).cast("long").alias("total"),
            F.explode(F.sequence(F.lit(0), F.floor((F.col(tokens) - 1) / longest).cast("int"))).alias("piece"),
            F.monotonically_increasing_id().alias("tie"),
            *order,
        )
        .select(
            key,
            "piece",
            F.least(F.lit(longest), F.col("total") - F.col("piece") * longest).alias("n_tokens"),
            "tie",
            *order,
        ),
        "pieces",
    )
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    kind = sizes.schema[key].dataType.simpleString()

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tie", "piece"], ignore_index=True)
        bins, offsets, final = best_fit(rows["n_tokens"].to_numpy(), costs)
        return rows.drop(columns="tie").assign(bin=bins, bin_offset=offsets, bin_length=final[bins])

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("tie", "piece"), F.lit(groups)))
    if order:
        placed = numbered(pieces, [F.col(c) for c in (*order, "tie", "piece")], "_place")
        dealt = placed.withColumn("pack_group", F.floor(F.col("_place") / GROUP_PIECES)).drop("_place", *order)
    return (
        dealt.groupBy("pack_group")
        .applyInPandas(
            pack,
            f"`{key}` {kind}, piece int, n_tokens long, pack_group long, bin long, bin_offset long, bin_length long",
        )
    )
