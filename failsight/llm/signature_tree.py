"""Similar sets within a group, found with signature trees.

Every set gets a bitmap of its hashed members. A tree's nodes hold the OR of
their sets' bitmaps and the range of their sizes. From these follows how many
members any two sets below a pair of nodes can share at most, so a walk down
two trees at once skips most pairs. What is left is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS, LEAF = 2048, 32


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BITS`` bits for each set of 64-bit hashes."""
    flags = np.zeros((len(sets), BITS), bool)
    flags[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets) % np.uint64(BITS)] = True
    return np.packbits(flags, axis=1).view("u8")


class Node:
    """The sets at ``rows``, split in two until a leaf."""

    def __init__(self, rows: np.ndarray, maps: np.ndarray, sizes: np.ndarray):
        self.rows, own = rows, sizes[rows]
        self.least, self.most = int(own.min()), int(own.max())
        # A set has at most this many members more than bits.
        self.hidden = int((own - np.bitwise_count(maps[rows]).sum(1)).max())
        half = len(rows) // 2
        self.children = [] if len(rows) <= LEAF else [Node(r, maps, sizes) for r in (rows[:half], rows[half:])]
        self.map = np.bitwise_or.reduce([c.map for c in self.children] if self.children else maps[rows])


def similar_enough(shared: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members have a Jaccard index of ``percent`` or more."""
    return 100 * shared >= percent * (a + b - shared)


def pairs_left(a: Node, b: Node, maps: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Walk two trees together and yield the pairs whose bitmaps and sizes allow enough common members."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        common = int(np.bitwise_count(a.map & b.map).sum())
        most = min(a.most, b.most, common + a.hidden, common + b.hidden)
        if not similar_enough(most, max(a.least, most), max(b.least, most), percent):
            continue
        if a.children or b.children:
            left, right = a.children or [a], b.children or [b]
            waiting += [(x, y) for i, x in enumerate(left) for j, y in enumerate(right) if a is not b or i <= j]
            continue
        one, two = maps[a.rows][:, None], maps[b.rows][None]
        size, other = sizes[a.rows][:, None], sizes[b.rows][None]
        missing = [np.bitwise_count(x & ~y).sum(2, dtype="i8") for x, y in ((one, two), (two, one))]
        most = np.minimum(size - missing[0], other - missing[1])
        for i, j in np.argwhere(similar_enough(most, size, other, percent)):
            if a is not b or i < j:
                yield int(a.rows[i]), int(b.rows[j])


def link_similar(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which chains of similar pairs connect, none of them superfluous.

    ``sides`` splits the sets in two; then only pairs across are compared.
    Empty sets are similar to nothing.
    """
    sizes = np.array([len(s) for s in sets], "i8")
    rows = np.flatnonzero(sizes)
    rows = rows[np.argsort(sizes[rows], kind="stable")]
    parts = [rows] if sides is None else [rows[sides[rows] == side] for side in (0, 1)]
    if any(len(p) == 0 for p in parts):
        return []
    maps = bitmaps(sets)
    trees = [Node(p, maps, sizes) for p in parts]
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for a, b in pairs_left(trees[0], trees[-1], maps, sizes, percent):
        if root(a) != root(b):
            both = np.concatenate([sets[a], sets[b]])
            both.sort()
            if similar_enough(int((both[1:] == both[:-1]).sum()), int(sizes[a]), int(sizes[b]), percent):
                parent[root(a)] = root(b)
                links.append((a, b))
    return links
