"""Signature trees: find sets that may overlap enough, without comparing all pairs.

The sets of a block are leaves of a binary tree, in order of size. A node keeps
the union of its leaves' bitmaps, their range of sizes, and the most elements
that any leaf has beyond its set bits. Two nodes are opened only if some pair
below them could still reach the wanted Jaccard similarity of 3/4.

Many blocks are searched together, level by level, with array operations.
"""

from __future__ import annotations

import numpy as np

PAIRS_AT_ONCE = 16_384  # few enough that what one batch joins spares the next ones
BITMAP_BYTES = 256_000_000


def bitmap(hashes: np.ndarray) -> bytes:
    """Bits of a set's hashes; twice as many bits as elements, up to the next power of two, 64 at least."""
    bits = max(64, 1 << (2 * len(hashes) - 1).bit_length()) if len(hashes) else 64
    marks = np.zeros(bits, bool)
    marks[(hashes & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of each pair; ``parent`` maps every label to its component's smallest."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low < high
        if not apart.any():
            return parent
        np.minimum.at(parent, high[apart], low[apart])
        while (parent != parent[parent]).any():
            parent = parent[parent]


class _Level:
    """Nodes of one height: first child below, bitmaps, size range, excess elements, first leaf."""

    def __init__(self, block, place, bits, low, high, excess, leaf, child=None) -> None:
        self.block, self.place, self.bits, self.low, self.high = block, place, bits, low, high
        self.excess, self.leaf, self.child = excess, leaf, child

    def above(self) -> _Level:
        up = self.place >> 1
        first = np.flatnonzero(np.concatenate([[True], (np.diff(self.block) != 0) | (np.diff(up) != 0)]))
        return _Level(
            self.block[first], up[first], np.bitwise_or.reduceat(self.bits, first, axis=0),
            np.minimum.reduceat(self.low, first), np.maximum.reduceat(self.high, first),
            np.maximum.reduceat(self.excess, first), self.leaf[first], np.append(first, len(up)),
        )


def _search(block, sizes, labels, parent, bits, excess) -> tuple[list[np.ndarray], np.ndarray]:
    """Pairs of rows that may be similar, of one bitmap width, and the components that they join.

    ``excess`` is how many elements of each row's set have no set bit of their own.
    """
    starts = np.flatnonzero(np.concatenate([[True], np.diff(block) != 0]))
    place = np.arange(len(block)) - np.repeat(starts, np.diff(np.append(starts, len(block))))
    levels = [_Level(block, place, bits, sizes, sizes, excess, np.arange(len(block)))]
    while levels[-1].place.max(initial=0) > 0:
        levels.append(levels[-1].above())
    found = []
    for height in range(len(levels) - 1):
        nodes = levels[height]
        left = np.flatnonzero((nodes.place[:-1] % 2 == 0) & (nodes.block[:-1] == nodes.block[1:]))
        own = parent[labels]  # components as known before this height
        spans = []
        for level in levels[: height + 1]:
            least, most = np.minimum.reduceat(own, level.leaf), np.maximum.reduceat(own, level.leaf)
            spans.append((least, least == most))
        work = [(height, left, left + 1)]
        while work:
            at, a, b = work.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                work += [(at, a[half:], b[half:]), (at, a[:half], b[:half])]
                continue
            level, (label, single) = levels[at], spans[at]
            joined = single[a] & single[b] & (parent[label[a]] == parent[label[b]])
            most = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64)
            most = np.minimum(most + np.minimum(level.excess[a], level.excess[b]), np.minimum(level.high[a], level.high[b]))
            keep = ~joined & (7 * most >= 3 * (level.low[a] + level.low[b]))
            a, b = a[keep], b[keep]
            if at == 0:
                if len(a):
                    ends = np.sort(np.stack([parent[labels[a]], parent[labels[b]]], axis=1), axis=1)
                    first = np.unique(ends, axis=0, return_index=True)[1]
                    a, b = a[first], b[first]
                    parent = merge(parent, labels[a], labels[b])
                    found.append(np.stack([a, b], axis=1))
                continue
            # Open both nodes: every child of one meets every child of the other.
            first, after = levels[at].child[:-1], levels[at].child[1:]
            left, right = [], []
            for i in (0, 1):
                for j in (0, 1):
                    there = (first[a] + i < after[a]) & (first[b] + j < after[b])
                    left.append(first[a][there] + i)
                    right.append(first[b][there] + j)
            if len(a):
                work.append((at - 1, np.concatenate(left), np.concatenate(right)))
    return found, parent


def similar_candidates(block: np.ndarray, sizes: np.ndarray, sets: np.ndarray, bitmaps: list[bytes]) -> np.ndarray:
    """Pairs of rows whose sets may have a Jaccard similarity of 3/4, enough to connect all such rows.

    Rows come in order of block, then size; ``sets`` names the set of each row.
    A reported pair joins the components of its sets at once, so a family of
    like sets yields about as many pairs as it has members.
    """
    widths = np.fromiter(map(len, bitmaps), np.int64, len(bitmaps))
    known, labels = np.unique(sets, return_inverse=True)
    parent = np.arange(len(known))
    pairs = [np.empty((0, 2), np.int64)]
    for width in np.unique(widths):
        # Sizes within 3/4 of each other have equal widths or one step apart; the wider is folded.
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        starts = np.flatnonzero(np.concatenate([[True], np.diff(block[rows]) != 0]))
        counts = np.diff(np.append(starts, len(rows)))
        narrow = np.add.reduceat((widths[rows] == width).astype(np.int64), starts)
        rows = rows[np.repeat((counts > 1) & (narrow > 0), counts)]
        if not len(rows):
            continue
        bits = np.empty((len(rows), width), np.uint8)
        for wide in (False, True):
            at = np.flatnonzero((widths[rows] == 2 * width) == wide)
            raw = np.frombuffer(b"".join(bitmaps[i] for i in rows[at]), np.uint8).reshape(len(at), 1 + wide, width)
            bits[at] = np.bitwise_or.reduce(raw, axis=1)
        bits = bits.view(np.uint64)
        excess = sizes[rows] - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        found, parent = _search(block[rows], sizes[rows], labels[rows], parent, bits, excess)
        pairs += [rows[p] for p in found]
    return np.concatenate(pairs)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets, given as distinct values, have a Jaccard similarity of 3/4 or more."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= 75 * (len(a) + len(b) - both)


def similar_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Pairs of ``sets`` with a Jaccard similarity of 3/4 or more, enough to connect all that such pairs connect.

    Every element that two sets share gets a bit of its own, so the bitmaps
    count overlaps exactly. Where they would take too much memory, elements
    share bits, and every pair left is compared in full.
    """
    if len(sets) == 2:
        return np.array([[0, 1]] if similar(*sets) else np.empty((0, 2)), np.int64)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    order = np.argsort(sizes, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes[order])
    _, element, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    shared = counts > 1
    element, owner = (np.cumsum(shared) - 1)[element][shared[element]], owner[shared[element]]
    words = max(1, -(-int(shared.sum()) // 64))
    exact = len(sets) * words * 8 <= BITMAP_BYTES
    if not exact:
        words = max(1, BITMAP_BYTES // (8 * len(sets)))
    bits = np.zeros((len(sets), words), np.uint64)
    place = element % (64 * words)
    np.bitwise_or.at(bits, (owner, place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
    rows, block = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    if exact:
        found, _ = _search(block, sizes[order], rows, rows.copy(), bits, block)
        return order[np.concatenate([np.empty((0, 2), np.int64), *found])]
    parent, pairs = rows.copy(), []
    for a in rows:
        most = np.bitwise_count(bits[a] & bits[a + 1 :]).sum(axis=1, dtype=np.int64)
        most += np.bincount(owner, minlength=len(sets))[a] - np.bitwise_count(bits[a]).sum(dtype=np.int64)
        for b in a + 1 + np.flatnonzero(7 * most >= 3 * (sizes[order][a] + sizes[order][a + 1 :])):
            if parent[a] != parent[b] and similar(sets[order[a]], sets[order[b]]):
                parent = merge(parent, np.array([a]), np.array([b]))
                pairs.append((order[a], order[b]))
    return np.array(pairs, np.int64).reshape(-1, 2)
