"""Signature trees: which of some sets are linked by high Jaccard similarity.

A set's signature is a bitmap of its hashed items. A node of the tree holds the
OR of the bitmaps below it and the range of their sizes, which bound how many
items any set of one node can share with any set of another. Traversing the
tree against itself, a pair of nodes is given up as soon as that bound is too
low for a link; what reaches the leaves is compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

FAN = 8
WORDS_AT_ONCE = 1 << 21


class SignatureTree:
    """``ids``: items of all sets as numbers from 0, set after set; set i has
    ``ids[first[i]:first[i + 1]]``, all different and at least one."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, percent: int):
        self.percent = percent
        size = np.diff(first)
        bits = 1 << int(np.clip(np.ceil(np.log2(np.median(size) * 6)), 6, 14))
        # Similar sizes, and within them sets with the same first item, lie together.
        low = np.minimum.reduceat(ids, first[:-1])
        self.order = np.lexsort((low, (np.log(size) / np.log(101 / percent)).astype(int)))
        self.size = size[self.order]
        self.sets = [ids[first[i] : first[i + 1]].astype(np.int32) for i in self.order]
        self.mine = np.zeros(int(ids.max()) + 1, bool)
        place = np.empty(len(size), np.int64)
        place[self.order] = np.arange(len(size))
        bit = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - int(np.log2(bits)))).astype(np.int64)
        table = np.zeros((len(size), bits), bool)
        table[np.repeat(place, size), bit] = True
        maps = np.packbits(table, axis=1).view(np.uint64)
        # Items beyond the number of bits set share a bit with another one.
        self.levels = [(maps, self.size, self.size, self.size - np.bitwise_count(maps).sum(1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            maps, least, most, extra = self.levels[-1]
            at = np.arange(0, len(maps), FAN)
            self.levels.append(
                (np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.maximum.reduceat(extra, at))
            )

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any set of node a may be linked with any of node b."""
        maps, least, most, extra = self.levels[level]
        ok = (100 * most[a] >= self.percent * least[b]) & (100 * most[b] >= self.percent * least[a])
        at = np.flatnonzero(ok)
        shared = np.bitwise_count(maps[a[at]] & maps[b[at]]).sum(1, dtype=np.int64) + np.minimum(extra[a[at]], extra[b[at]])
        # Sharing s of m + n items is a link from s * (100 + percent) >= percent * (m + n).
        ok[at] = shared * (100 + self.percent) >= self.percent * (least[a[at]] + least[b[at]])
        return ok

    def linked(self, a: int, others: np.ndarray) -> np.ndarray:
        """Those of the other leaves that are linked with leaf a, by exact counts."""
        self.mine[self.sets[a]] = True
        found = self.mine[np.concatenate([self.sets[b] for b in others])]
        self.mine[self.sets[a]] = False
        size = self.size[others]
        shared = np.add.reduceat(found, np.cumsum(size) - size, dtype=np.int64)
        return others[shared * (100 + self.percent) >= self.percent * (size + self.size[a])]

    def links(self, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """Every wanted link once, as a set and some that it is linked with.
        ``wanted`` tells which pairs count, looking at ``width`` words of each."""
        root = np.zeros(1, np.int64)
        yield from self._walk(len(self.levels) - 1, root, root, wanted, width)

    def _walk(self, level, a, b, wanted, width):
        """Follow pairs of nodes (a <= b) down to the leaves, in bounded parts."""
        step = max(1, WORDS_AT_ONCE // ((self.levels[0][0].shape[1] + width) * (FAN * FAN if level else 1)))
        for k in range(0, len(a), step):
            x, y = a[k : k + step], b[k : k + step]
            keep = self.possible(level, x, y)
            x, y = x[keep], y[keep]
            if level:
                x = np.repeat(x, FAN * FAN) * FAN + np.tile(np.repeat(np.arange(FAN), FAN), len(x))
                y = np.repeat(y, FAN * FAN) * FAN + np.tile(np.arange(FAN), len(y) * FAN)
                keep = ((x <= y) if level > 1 else (x < y)) & (y < len(self.levels[level - 1][0]))
                yield from self._walk(level - 1, x[keep], y[keep], wanted, width)
            elif len(x):
                keep = (x < y) & wanted(self.order[x], self.order[y])
                x, y = x[keep], y[keep]
                by = np.argsort(x, kind="stable")
                x, y = x[by], y[by]
                cuts = np.flatnonzero(np.diff(x, prepend=-1))
                for i, j in zip(cuts, [*cuts[1:], len(x)]):
                    if len(found := self.linked(x[i], y[i:j])):
                        yield self.order[x[i]], self.order[found]
