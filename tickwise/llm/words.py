"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; ``A-Z`` count as ``a-z`` unless case is asked for.
Equal words have equal hashes in every task. A NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_CASED = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
_CODES = _CASED.copy()
_CODES[65:91] = _CODES[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    """``base`` to the power 0, 1, 2, ... modulo 2**64, kept for later calls."""
    if len(_powers[base]) < length:
        grown = np.full(max(length, _SLICE_BYTES * 2), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each text starts and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def in_pieces(batches: Iterator[pa.RecordBatch], column: int, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text each, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            until = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
            yield batch.slice(row, until - row)
            row = until


def _slice_hashes(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts between ``bounds``, and the number of words of each."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    inside = ~_BLANK[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * _power_table(_BASE, n)[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power_table(_INVERSE, n)[start])
    return hashes, np.diff(np.searchsorted(start, bounds))


def word_slices(texts: pa.Array, cased: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, words per row) for runs of rows of bounded size.

    A run holds about 256 KB of text, or one longer text, so that the working
    arrays stay in the processor's cache.
    """
    data, bounds = text_bytes(texts)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        until = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _SLICE_BYTES, "right")) - 1)
        own = bounds[row : until + 1]
        hashes, counts = _slice_hashes(data[own[0] : own[-1]], own - own[0], _CASED if cased else _CODES)
        yield row, hashes, counts
        row = until


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    parts = [counts for _, _, counts in word_slices(texts)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def shingle_sets(hashes: np.ndarray, counts: np.ndarray, width: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``width`` words.

    A row with fewer words has its whole sequence as one shingle, an empty row none.
    """
    starts = np.concatenate([[0], np.cumsum(counts)])
    n = len(hashes)
    joined = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        joined[: n - k] = joined[: n - k] * _BASE + hashes[k:]
    joined = mix(joined)
    out = []
    for row, count in enumerate(counts):
        a = starts[row]
        if count >= width:
            own = np.sort(joined[a : a + count - width + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif count:
            short = np.uint64(count)
            for h in hashes[a : a + count]:
                short = np.uint64((int(short) * int(_BASE) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            out.append(mix(np.array([short], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
