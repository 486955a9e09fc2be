"""Time intervals of one day, found in logarithmic time although they may overlap."""

from __future__ import annotations

import random
from collections.abc import Iterator


class _Node:
    __slots__ = ("key", "end", "latest", "weight", "left", "right")

    def __init__(self, key: tuple[int, str], end: int, weight: float):
        self.key, self.end, self.latest, self.weight = key, end, end, weight
        self.left: _Node | None = None
        self.right: _Node | None = None

    def settle(self) -> "_Node":
        """Renew the latest end of the subtree."""
        self.latest = max(self.end, self.left.latest if self.left else self.end,
                          self.right.latest if self.right else self.end)
        return self


def _split(node: _Node | None, key: tuple[int, str]) -> tuple[_Node | None, _Node | None]:
    """Nodes before ``key``, and the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node.settle(), rest
    first, node.left = _split(node.left, key)
    return first, node.settle()


def _join(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.weight > right.weight:
        left.right = _join(left.right, right)
        return left.settle()
    right.left = _join(left, right.left)
    return right.settle()


class IntervalTree:
    """Named intervals [start, end), ordered by start in a balanced tree whose
    nodes know the latest end below them.  A name has one interval at a time;
    one that isn't of positive length takes no time."""

    def __init__(self):
        self.places: dict[str, tuple[int, int]] = {}
        self.root: _Node | None = None
        self.random = random.Random(7)

    def add(self, name: str, start: int, end: int) -> None:
        self.remove(name)
        self.places[name] = start, end
        if start < end:
            before, after = _split(self.root, (start, name))
            self.root = _join(_join(before, _Node((start, name), end, self.random.random())), after)

    def remove(self, name: str) -> tuple[int, int] | None:
        """Take an interval out, and tell where it was."""
        place = self.places.pop(name, None)
        if place and place[0] < place[1]:
            before, rest = _split(self.root, (place[0], name))
            _, after = _split(rest, (place[0], name + "\0"))
            self.root = _join(before, after)
        return place

    def next_busy(self, time: int) -> tuple[int, int] | None:
        """Of the intervals that end after ``time``, the one that starts first."""
        node = self.root
        while node and node.latest > time:
            if node.left and node.left.latest > time:
                node = node.left
            elif node.end > time:
                return node.key[0], node.end
            else:
                node = node.right
        return None

    def is_free(self, start: int, end: int) -> bool:
        """Whether no interval overlaps [start, end)."""
        busy = self.next_busy(start)
        return busy is None or busy[0] >= end

    def free_slots(self, first: int, last: int, length: int) -> Iterator[int]:
        """Starts of slots in [first, last), each as early as the last one and busy time allow."""
        while first + length <= last:
            busy = self.next_busy(first)
            stop = min(busy[0], last) if busy else last
            while first + length <= stop:
                yield first
                first += length
            if not busy or busy[0] >= last:
                return
            first = busy[1]
