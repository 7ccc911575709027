"""An adaptive radix tree over byte strings.

Inner nodes hold the bytes that all keys below them share (path compression)
and change their layout as children are added: up to 16 are found by searching
their bytes, up to 48 by an index of 256 slots, more stand in a table of 256.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

_SEARCHED, _INDEXED = 16, 48


def common_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """``path`` follows the byte that leads here; ``entry`` belongs to the key that ends here."""

    __slots__ = ("path", "entry", "slots", "below")

    def __init__(self, path: bytes, entry=None):
        self.path, self.entry = path, entry
        self.slots: bytearray | None = bytearray()
        self.below: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.slots is None:
            return self.below[byte]
        if len(self.slots) <= _SEARCHED:
            at = self.slots.find(byte)
            return self.below[at] if at >= 0 else None
        slot = self.slots[byte]
        return self.below[slot - 1] if slot else None

    def children(self) -> Iterator[Node]:
        """In the order of their bytes."""
        if self.slots is None:
            return (n for n in self.below if n)
        if len(self.slots) <= _SEARCHED:
            return iter(self.below)
        return (self.below[slot - 1] for slot in self.slots if slot)

    def add(self, byte: int, node: Node) -> None:
        """A child for a byte that has none."""
        if self.slots is None:
            self.below[byte] = node
        elif len(self.slots) < _SEARCHED:
            at = bisect_left(self.slots, byte)
            self.slots.insert(at, byte)
            self.below.insert(at, node)
        elif len(self.below) < _INDEXED:
            if len(self.slots) == _SEARCHED:
                index = bytearray(256)
                for slot, known in enumerate(self.slots, 1):
                    index[known] = slot
                self.slots = index
            self.below.append(node)
            self.slots[byte] = len(self.below)
        else:
            self.below = [self.below[slot - 1] if slot else None for slot in self.slots]
            self.below[byte] = node
            self.slots = None

    def split(self, at: int) -> None:
        """Keep ``at`` bytes of the path; the rest moves to an only child."""
        lower = Node(self.path[at + 1:], self.entry)
        lower.slots, lower.below = self.slots, self.below
        byte, self.path, self.entry = self.path[at], self.path[:at], None
        self.slots, self.below = bytearray([byte]), [lower]


class RadixTree:
    def __init__(self):
        self.root: Node | None = None

    def insert(self, key: bytes, entry) -> None:
        """Add ``key``, or replace its entry."""
        if self.root is None:
            self.root = Node(key, entry)
            return
        node, at = self.root, 0
        while True:
            if not key.startswith(node.path, at):
                node.split(common_length(node.path, key[at: at + len(node.path)]))
            at += len(node.path)
            if at == len(key):
                node.entry = entry
                return
            below = node.child(key[at])
            if below is None:
                node.add(key[at], Node(key[at + 1:], entry))
                return
            node, at = below, at + 1

    def preorder(self) -> list[tuple[Node, int, int]]:
        """(node, number of its parent, bytes from the root to the node's end), parents first; the root's parent is -1."""
        found, waiting = [], [(self.root, -1, len(self.root.path))] if self.root else []
        while waiting:
            node, _, end = item = waiting.pop()
            waiting += [(n, len(found), end + 1 + len(n.path)) for n in node.children()]
            found.append(item)
        return found
