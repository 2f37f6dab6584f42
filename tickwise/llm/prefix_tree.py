"""Find linked sets by walking a prefix tree of ordered sets."""

from __future__ import annotations

import numpy as np


class _Overlaps:
    """Counts, for a few n-grams, how many of them every set has.

    N-grams of an eighth of the sets or more have a row with a 0 or 1 for each set,
    the others a list of their sets.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = [len(s) for s in sets]
        _, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
        self.n = len(sets)
        spread = np.bincount(self.codes)
        self.row = np.full(len(spread), -1)
        common = np.flatnonzero(spread * 8 >= self.n)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.n), np.uint8)
        held = self.row[self.codes]
        self.rows[held[held >= 0], owners[held >= 0]] = 1
        self.owners = owners[np.argsort(self.codes, kind="stable")]
        self.lists = np.concatenate([[0], np.cumsum(spread)])

    def count(self, i: int, begin: int, end: int) -> np.ndarray:
        """Members ``begin`` to ``end`` of set ``i``, found in each set."""
        codes = self.codes[self.starts[i] + begin : self.starts[i] + end]
        held = self.row[codes]
        found = np.zeros(self.n, np.int64)
        common = held[held >= 0]
        for at in range(0, len(common), 255):  # as many as a byte can count
            found += np.add.reduce(self.rows[common[at : at + 255]], 0, np.uint8)
        codes = codes[held < 0]
        if len(codes):
            first = self.lists[codes]
            lengths = self.lists[codes + 1] - first
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(first - ends + lengths, lengths)
            found += np.bincount(self.owners[places], minlength=self.n)
        return found


def connect(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets with 100 * intersection >= ``percent`` * union.

    ``sets`` are sorted, distinct and not empty. In the order of their members they are
    the leaves of a prefix tree, walked from left to right: the overlaps of a shared
    beginning with all sets are counted once and kept while the walk is below it. A
    branch is left as soon as no set can still reach the overlap it needs with the
    members that remain. Links inside a group that is connected already are left out.
    """
    if len(sets) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    sets = [sets[i] for i in order]
    overlaps, sizes = _Overlaps(sets), np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    links, kept = [], [(0, np.zeros(len(sets), np.int64))]
    for i, own in enumerate(sets):
        # the least overlap that links this set with each other one
        needed = -(-percent * (sizes + len(own)) // (100 + percent))
        needed[i] = len(own) + 1
        common = 0
        if i:
            n = min(len(own), len(sets[i - 1]))
            differs = own[:n] != sets[i - 1][:n]
            common = int(differs.argmax()) if differs.any() else n
        while kept[-1][0] > common:
            kept.pop()
        depth, shared = kept[-1]
        if depth < common:
            shared = shared + overlaps.count(i, depth, common)
            kept.append((common, shared))
            depth = common
        while depth < len(own) and (shared + len(own) - depth >= needed).any():
            step = min(len(own), depth + max(16, len(own) // 4))
            shared = shared + overlaps.count(i, depth, step)
            depth = step
        if depth < len(own):
            continue
        linked = np.flatnonzero(shared >= needed)
        others, at = np.unique(group[linked], return_index=True)
        for other, j in zip(others, linked[at], strict=True):
            if other != group[i]:
                links.append((order[i], order[j]))
                low, high = sorted((other, group[i]))
                group[group == high] = low
    return links
