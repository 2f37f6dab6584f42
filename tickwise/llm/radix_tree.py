"""An adaptive radix tree over byte strings."""

from __future__ import annotations

from collections.abc import Iterator

SPARSE, INDEXED = 16, 48


class Branch:
    """A node with the bytes that lead to it from its parent, and one child for each next byte.

    Up to 16 children lie beside a list of their bytes, up to 48 behind an index of 256
    bytes; more have one slot for each byte. ``value`` is set where a key ends.
    """

    __slots__ = ("path", "value", "index", "children")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value = path, value
        self.index: bytearray | None = bytearray()
        self.children: list[Branch | None] = []

    def _slot(self, byte: int) -> int:
        if self.index is None:
            return byte
        if len(self.index) < 256:
            return self.index.find(byte)
        return self.index[byte] - 1

    def child(self, byte: int) -> Branch | None:
        slot = self._slot(byte)
        return self.children[slot] if slot >= 0 else None

    def put(self, child: Branch) -> None:
        """Add ``child``, or replace the one of the same first byte; the layout grows with the children."""
        byte = child.path[0]
        if self.child(byte):
            self.children[self._slot(byte)] = child
            return
        if self.index is not None and len(self.children) == INDEXED:
            slots: list[Branch | None] = [None] * 256
            for old in self.children:
                slots[old.path[0]] = old
            self.index, self.children = None, slots
        elif self.index is not None and len(self.children) == SPARSE:
            places = bytearray(256)
            for place, old in enumerate(self.index, 1):
                places[old] = place
            self.index = places
        if self.index is None:
            self.children[byte] = child
            return
        self.children.append(child)
        if len(self.index) < 256:
            self.index.append(byte)
        else:
            self.index[byte] = len(self.children)

    def branches(self) -> Iterator[Branch]:
        return (child for child in self.children if child)


def _shared(a: bytes, b: bytes, start: int) -> int:
    """How many bytes of ``a`` stand in ``b`` from ``start`` on."""
    n = min(len(a), len(b) - start)
    if a[:n] == b[start : start + n]:
        return n
    low = 0
    while low < n:  # the first difference, by halving
        middle = (low + n) // 2
        if a[low : middle + 1] == b[start + low : start + middle + 1]:
            low = middle + 1
        else:
            n = middle
    return low


def insert(root: Branch, key: bytes, value: object) -> None:
    """Add ``key``; a path that it leaves half-way is split there."""
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            node.put(Branch(key[at:], value))
            return
        same = _shared(child.path, key, at)
        if same < len(child.path):
            middle = Branch(child.path[:same])
            child.path = child.path[same:]
            middle.put(child)
            node.put(middle)
            child = middle
        node, at = child, at + same
    node.value = value


def bottom_up(root: Branch) -> Iterator[tuple[Branch, int]]:
    """Every node after its children, with the length of the key that leads to it."""
    stack = [(root, len(root.path), False)]
    while stack:
        node, depth, seen = stack.pop()
        if seen:
            yield node, depth
        else:
            stack.append((node, depth, True))
            stack.extend((child, depth + len(child.path), False) for child in node.branches())
