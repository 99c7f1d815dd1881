"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and \\t-\\r, so splitting UTF-8 at
those single bytes equals splitting the text. Word hashes are differences of
one running sum over the bytes, which makes them independent of where a word
stands and costs a few nanoseconds a byte, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _UNBASE):
            p = np.full(max(n, SLICE_BYTES), base, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        _powers = tuple(made)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass(frozen=True)
class Words:
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text i.
    ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def grams(self, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-word windows that stay within a text, and for each
        text the place of its first window (one entry more than texts)."""
        size = np.diff(self.first)
        first = np.concatenate([[0], np.cumsum(np.maximum(size - n + 1, 0))])
        total = len(self.hashes) - n + 1
        if total <= 0 or not first[-1]:
            return np.empty(0, np.uint64), first
        factors = np.random.default_rng([n, seed]).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        out = np.full(total, np.uint64(n))
        for k in range(n):
            out += self.hashes[k : k + total] * factors[k]
        inside = np.ones(total, bool)
        for k in range(1, n):
            cut = self.first[1:-1] - k
            inside[cut[(cut >= 0) & (cut < total)]] = False
        return mix(out[inside]), first


def words(texts: pa.Array, fold_case: bool = False, plain: bool = False) -> Words:
    """Words of each text; null texts have none. ``fold_case`` reads A-Z as a-z;
    ``plain`` also ends words at ASCII punctuation."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    size = len(data)
    if not size:
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = ~(_NOT_ALPHANUMERIC if plain else _SPACE)[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _powers_to(size)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_FOLDED if fold_case else _BYTES)[data] * up[:size])])
    return Words(data, start, end, mix((total[end] - total[start]) * down[start]), np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``limit`` bytes of text, so that
    working memory doesn't depend on how many long texts meet in a batch."""
    offsets = np.concatenate([[0], np.cumsum(np.asarray(_bytes(batch[column])))])
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _bytes(texts: pa.Array) -> pa.Array:
    import pyarrow.compute as pc

    return pc.binary_length(texts).fill_null(0).cast(pa.int64())
