"""Remove passages that an earlier document holds already, word for word.

A passage counts if it is at least ``width`` words long. Looking up every stretch of that
length would move several times the text. Instead, shorter stretches, the anchors, are
looked up, and only at some positions: those whose number modulo a period lies in a
difference cover. Two copies of a passage have an anchor at the same place in it, wherever
it starts in each document. So a stretch of full length can only be shared if it holds a
shared anchor; such stretches are then looked up themselves.

Both look-ups work alike. Each task settles what it can among its own documents and sends
one document for each stretch, so that a passage that everyone quotes does not pile up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress, count
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import in_pieces, mix, word_slices

# Difference covers: any two positions reach the cover together after the same number of steps below the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9)}
PART_BYTES = 4 << 20
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_SIGN = np.uint64(1 << 63)
_ASKED = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("entries", pa.binary())])
_FOUND = pa.schema([("part", pa.int32()), ("entries", pa.binary())])

Entries = np.ndarray  # rows of (code of a stretch, document), both as unsigned numbers that sort alike


def _packed(entries: Entries) -> bytes:
    """Entries byte by byte of their numbers: bytes that are all alike shrink in a shuffle."""
    return np.ascontiguousarray(entries.view(np.uint8).reshape(-1, 16).T).tobytes()


def _unpacked(blobs: pa.ChunkedArray) -> Entries:
    parts = [np.frombuffer(b.as_py(), np.uint8).reshape(16, -1).T for b in blobs]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, 16), np.uint8), *parts])).view(np.uint64)


def _dealt(entries: Entries, part: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Entries packed by part."""
    order = np.argsort(part, kind="stable")
    entries, part = entries[order], part[order]
    parts, starts = np.unique(part, return_index=True)
    return parts, [_packed(e) for e in np.split(entries, starts[1:])] if len(parts) else []


def _settled(entries: Entries, first_too: bool) -> tuple[Entries, Entries]:
    """The smallest document of each code, and the entries whose code a smaller document has.

    With ``first_too`` the latter include the smallest document, if there are others.
    """
    entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
    new = np.ones(len(entries), bool)
    new[1:] = (entries[1:] != entries[:-1]).any(axis=1)
    entries = entries[new]
    first = np.ones(len(entries), bool)
    first[1:] = entries[1:, 0] != entries[:-1, 0]
    shared = ~first
    if first_too:
        shared[:-1] |= shared[1:]
    return entries[first], entries[shared]


def _home(entries: Entries, parts: int) -> np.ndarray:
    """Part of each entry's document."""
    return (entries[:, 1] ^ _SIGN).view(np.int64) % parts


def _questions(entries: Entries, part_of: Callable, parts: int, first_too: bool) -> pa.RecordBatch:
    """What is to be asked of other tasks, by code, and what is settled already, by document."""
    asked, settled = _settled(entries, first_too)
    where, blobs = _dealt(asked, part_of(asked[:, 0]))
    home, known = _dealt(settled, _home(settled, parts))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([where, home]).astype(np.int32)),
            pa.array(np.repeat([False, True], [len(where), len(home)])),
            pa.array(blobs + known, pa.binary()),
        ],
        schema=_ASKED,
    )


def _answers(asked: DataFrame, parts: int, first_too: bool) -> DataFrame:
    """Entries that share their code with another document's, by part of their document."""

    def answer(rows: pa.Table) -> pa.Table:
        known = rows.filter(rows["settled"])
        _, shared = _settled(_unpacked(rows.filter(pc.invert(rows["settled"]))["entries"]), first_too)
        home, blobs = _dealt(shared, _home(shared, parts))
        found = pa.Table.from_arrays([pa.array(home.astype(np.int32)), pa.array(blobs, pa.binary())], schema=_FOUND)
        return pa.concat_tables([known.select(["part", "entries"]), found])

    return asked.groupBy("part").applyInArrow(answer, "part int, entries binary")


def _codes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` words from each position on."""
    out = np.zeros(len(hashes), np.uint64)
    for k in range(min(length, len(hashes))):
        out[: len(hashes) - k] = out[: len(hashes) - k] * _STEP + hashes[k:]
    return mix(out)


def _places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every word, its number in its text and how many words are left from it on."""
    ends = np.cumsum(counts)
    index = np.arange(ends[-1] if len(ends) else 0)
    return index - np.repeat(ends - counts, counts), np.repeat(ends, counts) - index


class _Scheme:
    """Anchors and full stretches of one width."""

    def __init__(self, width: int, parts: int):
        self.width, self.parts = width, parts
        self.period = max(p for p in COVERS if 2 * p - 1 <= width)
        self.cover = np.isin(np.arange(self.period), COVERS[self.period])

    def anchor_part(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(32)).astype(np.int64)

    def stretch_part(self, codes: np.ndarray) -> np.ndarray:
        return (codes % np.uint64(self.parts)).astype(np.int64)

    def anchors(self, hashes: np.ndarray, counts: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, Entries]:
        """Positions and entries of the anchors of some texts.

        Anchors only lead to stretches, so half of their code is enough beside the part it falls in.
        """
        place, left = _places(counts)
        long = np.repeat(counts >= self.width, counts)
        at = np.flatnonzero(self.cover[place % self.period] & long & (left > self.width - self.period))
        codes = _codes(hashes, self.width - self.period + 1)[at]
        codes = self.stretch_part(codes).astype(np.uint64) << np.uint64(32) | codes >> np.uint64(32)
        return at, np.stack([codes, np.repeat(docs, counts)[at]], 1)

    def stretches(self, hashes: np.ndarray, counts: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, Entries]:
        """Positions and entries of all full stretches of some texts."""
        at = np.flatnonzero(_places(counts)[1] >= self.width)
        return at, np.stack([_codes(hashes, self.width)[at], np.repeat(docs, counts)[at]], 1)


def _keys(column: pa.Array) -> np.ndarray:
    """Document keys as unsigned numbers of the same order."""
    return np.asarray(column.cast(pa.int64()).fill_null(0)).view(np.uint64) ^ _SIGN


def _one(entries: Entries) -> np.ndarray:
    """One number for each entry."""
    return mix(entries[:, 0] + mix(entries[:, 1] * _STEP))


def _among(entries: Entries, pool: np.ndarray) -> np.ndarray:
    """Which entries are in the sorted ``pool``."""
    if not len(pool):
        return np.zeros(len(entries), bool)
    wanted = _one(entries)
    return pool[np.minimum(np.searchsorted(pool, wanted), len(pool) - 1)] == wanted


def _first_scan(scheme: _Scheme) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 1):
            found, docs = [np.zeros((0, 2), np.uint64)], _keys(batch.column(0))
            for row, hashes, counts in word_slices(batch.column(1), cased=True):
                found.append(scheme.anchors(hashes, counts, docs[row : row + len(counts)])[1])
            yield _questions(np.concatenate(found), scheme.anchor_part, scheme.parts, first_too=True)

    return scan


def _second_scan(scheme: _Scheme) -> Callable:
    """Full stretches that hold a shared anchor."""

    def scan(marks: pa.Table, texts: pa.Table) -> pa.Table:
        marked = _unpacked(marks["entries"])
        docs = _keys(texts[texts.column_names[0]].combine_chunks())
        texts = texts.filter(pa.array(np.isin(docs, marked[:, 1]))).select([1])
        docs = docs[np.isin(docs, marked[:, 1])]
        pool, found = np.sort(_one(marked)), [np.zeros((0, 2), np.uint64)]
        for row, hashes, counts in word_slices(texts.column(0), cased=True):
            own = docs[row : row + len(counts)]
            at, anchors = scheme.anchors(hashes, counts, own)
            shared = np.zeros(len(hashes) + scheme.period + 1, np.int64)
            shared[at[_among(anchors, pool)] + 1] = 1
            shared = np.cumsum(shared)
            at, stretches = scheme.stretches(hashes, counts, own)
            found.append(stretches[shared[at + scheme.period] > shared[at]])
        return pa.Table.from_batches(
            [_questions(np.concatenate(found), scheme.stretch_part, scheme.parts, first_too=False)]
        )

    return scan


def _last_scan(scheme: _Scheme, schema: pa.Schema) -> Callable:
    """Texts without the words of stretches that an earlier document has."""

    def scan(marks: pa.Table, texts: pa.Table) -> pa.Table:
        pool = np.sort(_one(_unpacked(marks["entries"])))
        keys, column = texts.column(0), texts.column(1).combine_chunks()
        docs, known = _keys(keys.combine_chunks()), np.asarray(keys.is_valid())
        words, removed, kept = [], [], []
        for row, hashes, counts in word_slices(column, cased=True):
            at, stretches = scheme.stretches(hashes, counts, docs[row : row + len(counts)])
            gone = at[_among(stretches, pool) & np.repeat(known[row : row + len(counts)], counts)[at]]
            cover = np.bincount(gone, minlength=len(hashes) + 1) - np.bincount(gone + scheme.width, minlength=len(hashes) + 1)
            stays = np.cumsum(cover)[:-1] == 0
            ends = np.cumsum(counts)
            left = np.concatenate([[0], np.cumsum(stays)])
            rest = left[ends] - left[ends - counts]
            for i, (end, n) in enumerate(zip(ends, counts, strict=True)):
                parts = (column[row + i].as_py() or "").encode().split()  # at blanks, tabs and line ends only
                kept.append(b" ".join(parts if rest[i] == n else compress(parts, stays[end - n : end])))
            words.append(counts)
            removed.append(counts - rest)
        numbers = (pa.array(np.concatenate([np.zeros(0, np.int64), *column])) for column in (words, removed))
        return pa.Table.from_arrays([keys, *numbers, pa.array(kept, pa.binary()).cast(pa.string())], schema=schema)

    return scan


def _prime(least: int) -> int:
    """The smallest odd prime from ``least`` on; keys in regular steps spread evenly modulo a prime."""
    return next(n for n in count(max(3, least) | 1, 2) if all(n % d for d in range(3, isqrt(n) + 1, 2)))


def remove_repeated_passages(docs: DataFrame, width: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` of every row.

    A word goes if it lies in ``width`` consecutive words that also stand in a document
    with a smaller key; case matters, and what is removed elsewhere makes no difference.
    ``kept`` joins the other words by one space. ``key`` must be a whole number. Rows that
    share a key count as one document and do not cost each other words. Rows with a NULL
    key keep all words and cost others none. A NULL text has no words.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = _prime(size // PART_BYTES)
    scheme = _Scheme(width, parts)
    home = F.coalesce(F.pmod(key, F.lit(parts)), F.pmod(F.xxhash64(text), F.lit(parts))).cast("int")
    texts = docs.select(key, text, home.alias("part"))

    asked = texts.where(F.col(key).isNotNull()).select(key, text).mapInArrow(
        _first_scan(scheme), "part int, settled boolean, entries binary"
    )
    anchors = _answers(asked, parts, first_too=True)
    asked = (
        anchors.groupBy("part")
        .cogroup(texts.groupBy("part"))
        .applyInArrow(_second_scan(scheme), "part int, settled boolean, entries binary")
    )
    kind = docs.schema[key].dataType.simpleString()
    fields = pa.schema(
        [(key, {"bigint": pa.int64(), "int": pa.int32()}[kind]), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]
    )
    return (
        _answers(asked, parts, first_too=False)
        .groupBy("part")
        .cogroup(texts.groupBy("part"))
        .applyInArrow(_last_scan(scheme, fields), f"`{key}` {kind}, n_words long, n_removed long, kept string")
    )
