"""Texts as numbers of their distinct fragments.

Tokenizers never join a word with the space behind it, so a text can be cut at
each space that follows a word. Most fragments of a corpus repeat: tokenizers
work once per distinct fragment of a slice of texts, and each text is put
together from numbers. Cutting and numbering run in Arrow, without a Python
object per word.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8_000_000
# Spaces that follow white space, or begin a text, belong to one run with it.
_WHITE = r"\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}"
_RUN = f"(?:^|[{_WHITE}]) "
_EDGE = re.compile(r"(?<=\S) ")


def numbered(texts: pa.Array, whole: tuple[str, ...] = ()) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct fragments without the space before them; the number of each
    fragment of all texts, one text after the other; and where each text begins
    (one entry more than texts). Every text has at least one fragment, be it
    empty. Texts that contain a string of ``whole`` aren't cut."""
    texts = texts.fill_null("")
    odd = pc.match_substring_regex(texts, _RUN)
    for s in whole:
        odd = pc.or_(odd, pc.match_substring(texts, s))
    parts = pc.split_pattern(pc.if_else(odd, "", texts), " ")
    size, flat = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64), parts.flatten()
    start = np.cumsum(size) - size
    rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
    if len(rows):
        cuts = [[t] if any(s in t for s in whole) else _EDGE.split(t) for t in texts.take(pa.array(rows)).to_pylist()]
        size[rows] = [len(c) for c in cuts]
        start[rows] = len(flat) + np.cumsum(size[rows]) - size[rows]
        flat = pa.concat_arrays([flat, pa.array([p for c in cuts for p in c], flat.type)])
    found = flat.dictionary_encode()
    numbers = found.indices.to_numpy(zero_copy_only=False)
    return found.dictionary.to_numpy(zero_copy_only=False).tolist(), numbers[runs(start, size)] if len(rows) else numbers, np.concatenate([[0], np.cumsum(size)])


def runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of all runs ``start[i]:start[i] + size[i]``, one after the other."""
    ends = np.cumsum(size)
    return np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i, 0 for empty runs."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]
