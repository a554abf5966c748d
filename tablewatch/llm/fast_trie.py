"""A z-fast trie over paths that are given by the hashes of their prefixes.

Chains of places with the same paths below them are one compacted node. It is
stored under its handle: the prefix whose length is the number between the
node's ends that is divisible by the highest power of two. A binary search
over such lengths finds where a path leaves the trie with a logarithmic
number of lookups, however long the path is.
"""

from __future__ import annotations

import numpy as np


def fattest(low: int, high: int) -> int:
    """The number in (``low``, ``high``] that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """The places ``low`` + 1 to ``high`` of a path and what was put at the last."""

    __slots__ = ("path", "row", "low", "high", "parent", "values")

    def __init__(self, path: list[int], row: int, low: int, high: int, parent: Node | None):
        self.path, self.row, self.low, self.high, self.parent, self.values = path, row, low, high, parent, None


class FastTrie:
    """Takes one batch of paths. All that start with the same prefix share
    their nodes; ``path[0]`` is the hash of what stands before the path."""

    def __init__(self) -> None:
        self.handles: dict[int, Node] = {}  # by the hash of the handle
        self.tops: dict[int, Node] = {}  # by the hash of the first place
        self.starts: dict[int, Node] = {}

    def _last_within(self, path: list[int], end: int) -> Node:
        """The deepest node that the path runs through to its end."""
        node, low, high = self.starts[path[0]], 0, end
        while low < high:
            length = fattest(low, high)
            found = self.handles.get(path[length])
            if found is None:
                high = length - 1
            elif found.high <= end and found.path[found.high] == path[found.high]:
                node, low = found, found.high
            else:
                return found.parent  # the path ends or turns off inside this node
        return node

    def _cut(self, node: Node, at: int) -> Node:
        """Makes the places of ``node`` up to ``at`` a node of their own."""
        upper = Node(node.path, node.row, node.low, at, node.parent)
        del self.handles[node.path[fattest(node.low, node.high)]]
        self.tops[node.path[node.low + 1]] = upper
        node.low, node.parent = at, upper
        self.tops[node.path[at + 1]] = node
        for part in (upper, node):
            self.handles[part.path[fattest(part.low, part.high)]] = part
        return upper

    def place(self, path: list[int], row: int, end: int) -> Node:
        """The node that ends at place ``end`` of ``path``; made where missing.
        ``row`` is kept with new nodes, to find more about their path."""
        if path[0] not in self.starts:
            self.starts[path[0]] = Node(path, row, 0, 0, None)
        node = self._last_within(path, end)
        if node.high == end:
            return node
        below = self.tops.get(path[node.high + 1])
        if below is not None:
            same, other = node.high + 1, min(below.high, end) + 1
            while other - same > 1:  # how far the path goes along with the node
                middle = (same + other) // 2
                same, other = (middle, other) if below.path[middle] == path[middle] else (same, middle)
            node = below if same == below.high else self._cut(below, same)
            if same == end:
                return node
        leaf = Node(path, row, node.high, end, node)
        self.tops[path[leaf.low + 1]] = self.handles[path[fattest(leaf.low, end)]] = leaf
        return leaf

    def edges(self, merge) -> list[Node]:
        """All nodes with places, each with ``merge`` of the values put at or
        below it."""
        nodes = sorted(self.tops.values(), key=lambda n: -n.high)
        for node in nodes:
            above = node.parent
            if above.low < above.high and node.values is not None:
                above.values = node.values if above.values is None else merge(above.values, node.values)
        return nodes


def places(nodes: list[Node]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place of the nodes: index of its node, row of its path, place."""
    sizes = np.array([n.high - n.low for n in nodes], np.int64)
    node = np.repeat(np.arange(len(nodes)), sizes)
    first = np.array([n.low + 1 for n in nodes], np.int64) - (np.cumsum(sizes) - sizes)
    return node, np.array([n.row for n in nodes], np.int64)[node], np.arange(sizes.sum()) + first[node]
