"""Split a corpus into shards of near-equal size without parting equal texts.

Groups of equal texts stand in the order of their text hash. The smallest shard
capacity for which a greedy pass over the groups needs no more than the wanted
number of shards is found by binary search, and the corpus is cut there. The
search runs on sums per hash range: ranges that hold a cut are split further
until every cut falls between two groups, so the result is exact while the
summary stays small at any corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import numbered, stored

ROW_BYTES = 8
_FIRST_SHIFT = 48
_STEP = 8


class HashRange(NamedTuple):
    """Smallest and largest hash present in a range, and the bytes of its rows."""

    low: int
    high: int
    size: int

    @property
    def atomic(self) -> bool:
        return self.low == self.high


def _ranges(rows: DataFrame, shift: int, within: list[tuple[int, int]] | None) -> list[HashRange]:
    if within is not None:
        wanted = F.lit(False)
        for low, high in within:
            wanted = wanted | F.col("text_hash").between(low, high)
        rows = rows.where(wanted)
    sums = rows.groupBy(F.shiftright("text_hash", shift).alias("range")).agg(
        F.min("text_hash").alias("low"), F.max("text_hash").alias("high"), F.sum("size").alias("size")
    )
    return sorted(HashRange(r.low, r.high, r.size) for r in sums.collect())


def _edge_cuts(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Greedy cuts at known edges: indexes into ``ends``, or None if too many are needed."""
    at, cuts = 0, []
    while at < len(ends) - 1:
        until = bisect_right(ends, ends[at] + capacity) - 1
        if until == at or len(cuts) == shards:
            return None
        cuts.append(until)
        at = until
    return cuts


def _loose_cuts(ranges: list[HashRange], ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Greedy cuts as if ranges of several groups could be cut anywhere: no real cuts get further."""
    at, cuts = 0, []
    while at < ends[-1]:
        until = min(at + capacity, ends[-1])
        i = bisect_right(ends, until) - 1
        if i < len(ranges) and ranges[i].atomic:
            until = ends[i]
        if until <= at or len(cuts) == shards:
            return None
        cuts.append(until)
        at = until
    return cuts


def _smallest(low: int, high: int, fits) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def _even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Cuts within ``capacity`` that lie as near to even shares as the capacity lets them."""
    last = len(ends) - 1
    earliest = [last]
    while len(earliest) < shards:
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    earliest.reverse()
    at, cuts = 0, []
    for k in range(1, shards):
        top = bisect_right(ends, ends[at] + capacity) - 1
        goal = ends[-1] * k // shards
        near = bisect_left(ends, goal)
        if near and goal - ends[near - 1] < ends[min(near, last)] - goal:
            near -= 1
        at = max(at, earliest[k - 1], min(top, near))
        cuts.append(at)
    return cuts


def _split(ranges: list[HashRange], shards: int) -> tuple[list[int], list[HashRange]]:
    """First hash of every shard but the first, and the ranges to look into before that is exact."""
    ends = [0, *accumulate(r.size for r in ranges)]
    least = -(-ends[-1] // shards)
    loose = _smallest(least, ends[-1], lambda c: _loose_cuts(ranges, ends, c, shards) is not None)
    tight = _smallest(loose, ends[-1], lambda c: _edge_cuts(ends, c, shards) is not None)
    if loose < tight:
        far = _loose_cuts(ranges, ends, tight, shards)
        near, at = [], 0
        for _ in far:
            at = bisect_right(ends, ends[at] + loose) - 1
            near.append(ends[at])
        spans = [(a, b) for a, b in zip(near, far, strict=True)]
        unsure = [
            r
            for r, begin, end in zip(ranges, ends, ends[1:])
            if not r.atomic and any(begin <= b and a <= end for a, b in spans)
        ]
        if unsure:
            return [], unsure
    past = ranges[-1].high + 1
    return [ranges[i].low if i < len(ranges) else past for i in _even_cuts(ends, tight, shards)], []


def _spans(ranges: list[HashRange], unsure: list[HashRange]) -> list[tuple[int, int]]:
    """Hash intervals that cover ``unsure`` and no other range."""
    chosen, spans, open_ = set(unsure), [], False
    for r in ranges:
        if r in chosen:
            spans = [*spans[:-1], (spans[-1][0], r.high)] if open_ else [*spans, (r.low, r.high)]
        open_ = r in chosen
    return spans


def shard_bounds(rows: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """Hashes of texts that fill a shard alone, and the first hashes of the other shards but one.

    ``rows`` has ``text_hash`` and ``size``. A group larger than an even share of
    what is left gets a shard of its own; the others are cut so that the largest
    shard is as small as it can be.
    """
    ranges, shift = _ranges(rows, _FIRST_SHIFT, None), _FIRST_SHIFT
    while True:
        total = sum(r.size for r in ranges)
        unsure = [r for r in ranges if not r.atomic and r.size * shards * 64 > total] if shift < _FIRST_SHIFT or len(ranges) > shards * 64 else [r for r in ranges if not r.atomic]
        if not unsure or shift == 0:
            alone: list[int] = []
            rest = list(ranges)
            while rest and len(alone) < shards - 1:
                largest = max((r for r in rest if r.atomic), key=lambda r: r.size, default=None)
                if largest is None or largest.size * (shards - len(alone)) <= sum(r.size for r in rest):
                    break
                alone.append(largest.low)
                rest.remove(largest)
            if not rest:
                return alone, []
            cuts, unsure = _split(rest, shards - len(alone))
            if not unsure:
                return alone, cuts
        shift = max(0, shift - _STEP)
        split = _ranges(rows, shift, _spans(ranges, unsure))
        ranges = sorted({*ranges} - {*unsure} | {*split})


def shard_documents(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row's shard, with near-equal bytes per shard and equal texts together.

    Returns ``key``, ``size`` (UTF-8 bytes of the text, none for NULL, plus 8 for
    the row), ``text_crc32``, ``law`` (always ``bytes``), ``shard`` from 0 and
    ``slot``, the row's gapless place in its shard. NULL texts are grouped with
    empty ones, repeated rows stay, NULL keys come first in their shard, and an empty table
    gives an empty result. Other columns are not read.
    """
    body = F.col(text)
    rows = stored(
        docs.select(
            F.col(key),
            (F.coalesce(F.octet_length(body), F.lit(0)) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(F.coalesce(body, F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(F.coalesce(body, F.lit(""))).alias("text_hash"),
            F.monotonically_increasing_id().alias("tie"),
        ),
        "shard-rows",
    )
    alone, cuts = shard_bounds(rows, shards)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("text_hash") >= F.lit(cut)).cast("int")
    for k, text_hash in enumerate(alone):
        shard = F.when(F.col("text_hash") == text_hash, F.lit(shards - 1 - k)).otherwise(shard)
    placed = numbered(rows.withColumn("shard", shard), [F.col("shard"), F.col(key), F.col("tie")])
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        key,
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("position") - F.col("first")).alias("slot"),
    )
