"""Find stretches of text that repeat themselves, such as a sentence said again and again.

A run is a stretch of consecutive words in which words one period apart are equal, at
least two periods long, and not extendable. Words are looked at through a dictionary of
basic factors: for each power of two L every stretch of L words has a name, equal
stretches the same one. A run of period L to 2L - 1 shows up as stretches of L words that
come again within that distance. Such occurrences form arithmetic progressions, whose
gaps and borders propose the periods; each proposal is extended by comparing names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import in_pieces, mix, word_slices

MIN_WORDS = 12
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _longer_names(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all stretches of ``length`` words from those of half the length.

    Stretches that would leave the text get names of their own.
    """
    half, n = length // 2, len(names)
    out = mix(np.arange(n, dtype=np.uint64) * _STEP + np.uint64(length))
    inside = max(0, n - length + 1)
    out[:inside] = mix(names[:inside] * _STEP + names[half : half + inside])
    return out


def _proposals(places: np.ndarray, again: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs may lie and with which period, from sorted occurrences of equal stretches.

    ``again`` tells which place has the same stretch as the next one. Occurrences at most
    half a stretch apart form one progression. Inside a run, two progressions lie a period
    apart: the period leads from some place to the start of the next progression, or from
    the end of one to the end of the next.
    """
    n = len(places)
    gap = np.where(again, np.diff(places, append=0), 0)
    tied = again & (gap * 2 <= length)
    index = np.arange(n)
    last = np.minimum.accumulate(np.where(tied, n, index)[::-1])[::-1]
    follows = again[last]
    start = np.where(follows, last + 1, index)
    end = last[start]
    beyond = np.where(follows & again[end], end + 1, index)
    found = [
        (places, gap),
        (places, places[start] - places),
        (places[last], places[end] - places[last]),
        (places, places[beyond] - places),
    ]
    at, period = (np.concatenate(column) for column in zip(*found, strict=True))
    fits = (period >= length) & (period < 2 * length)
    return at[fits], period[fits]


def runs_of_words(words: np.ndarray, counts: np.ndarray, min_words: int) -> np.ndarray:
    """Rows of (text, start, length, period), sorted, for texts given by word hashes and counts."""
    text = np.repeat(np.arange(len(counts)), counts)
    levels = [mix(words ^ mix(text.astype(np.uint64) + _STEP))]  # texts share no names
    repeated = np.ones(len(words), bool)
    at, period = [], []
    length = 1
    while repeated.any():
        names = levels[-1]
        places = np.flatnonzero(repeated)
        places = places[np.argsort(names[places], kind="stable")]
        again = np.append(names[places[1:]] == names[places[:-1]], False)
        for column, values in zip((at, period), _proposals(places, again, length), strict=True):
            column.append(values)
        repeated[places] = again | np.roll(again, 1)
        length *= 2
        half = length // 2
        repeated[: len(words) - half] &= repeated[half:]
        repeated[max(0, len(words) - length + 1) :] = False
        levels.append(_longer_names(names, length))
    if not at:
        return np.zeros((0, 4), np.int64)
    begin, end, period = _extend(levels, *np.unique([np.concatenate(at), np.concatenate(period)], axis=1))
    long = end - begin >= np.maximum(min_words, 2 * period)
    begin, end, period = begin[long], end[long], period[long]
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    smallest = np.append(True, (begin[1:] != begin[:-1]) | (end[1:] != end[:-1]))[: len(begin)]
    begin, end, period = begin[smallest], end[smallest], period[smallest]
    starts = np.concatenate([[0], np.cumsum(counts)])
    return np.stack([text[begin], begin - starts[text[begin]], end - begin, period], 1)


def _extend(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of the longest stretch of each period around each place."""
    n = len(levels[0])
    right, left = at.copy(), at.copy()
    for level in reversed(range(len(levels))):
        names, length = levels[level], 1 << level
        other = right + period
        equal = (other < n) & (names[np.minimum(right, n - 1)] == names[np.minimum(other, n - 1)])
        right += equal * length
        before = left - length
        equal = (before >= 0) & (names[np.maximum(before, 0)] == names[np.maximum(before, 0) + period])
        left -= equal * length
    return left, right + period, period


def _collapsed(text: str | None, runs: np.ndarray) -> bytes:
    """The words of ``text``, without those that repeat a run's first period, joined by one space."""
    words = (text or "").encode().split()  # bytes are split at blanks, tabs and line ends only
    if len(runs):
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
        np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, np.cumsum(covered)[:-1] == 0)
    return b" ".join(words)


def collapse_runs(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists start (word number from 0), length and smallest period of every
    stretch of at least ``min_words`` words and two periods that repeats itself, by start.
    Runs may overlap. ``collapsed`` is the text with each run cut to its first period.
    Words keep their case. A NULL or empty text has no runs and collapses to an empty
    one; keys may be NULL or repeated, and every row is looked at alone and whole.
    """
    kind = docs.schema[key].dataType.simpleString()
    fields = ["start", "length", "period"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 1):
            parts = [np.zeros((0, 4), np.int64)]
            for row, hashes, counts in word_slices(batch.column(1), cased=True):
                parts.append(runs_of_words(hashes, counts, min_words) + [row, 0, 0, 0])
            found = np.concatenate(parts)
            bounds = np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1))
            runs = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], fields)
            own = (found[a:b, 1:] for a, b in zip(bounds, bounds[1:], strict=False))
            texts = [_collapsed(t.as_py(), r) for t, r in zip(batch.column(1), own, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(bounds.astype(np.int32), runs), pa.array(texts).cast(pa.string())],
                [key, "runs", "collapsed"],
            )

    return docs.select(key, text).mapInArrow(
        scan, f"`{key}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_summary(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of :func:`collapse_runs`: number of runs, the longest one, and digests of all runs and of the text.

    Of equally long runs the first counts. ``exponent_milli`` tells how often the longest
    run repeats its period, in thousandths. Without runs the columns about it are NULL.
    """
    by_length = F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period")))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    longest = found.withColumn("_top", F.try_element_at(F.sort_array(by_length), F.lit(1)))
    length, period = -F.col("_top.shorter"), F.col("_top.period")
    return longest.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_top.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
