"""Token ids of byte-level BPE tokenizer files.

The ids are those of the ``tokenizers`` library with the same file. In these
vocabularies a merged piece's id is also its rank, so tiktoken, which is several
times faster, gives the same ids.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from playerlens.llm.fragments import numbered, runs, sums
from playerlens.llm.token_counts import byte_characters

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """Encoder for one file. ``special`` are strings that the library reads as
    one token each unless they are to be plain text."""

    def __init__(self, tokenizer_json: str):
        parsed = json.loads(tokenizer_json)
        self.file = tokenizer_json
        self.special = tuple(t["content"] for t in parsed.get("added_tokens", ()))
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ranks = {
            bytes(byte_of[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items() if piece not in self.special
        }
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size[list(ranks.values())] = [len(b) for b in ranks]
        self.fast = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._library: Tokenizer | None = None

    def _alone(self, part: str, plain: bool) -> list[int]:
        if plain or not any(s in part for s in self.special):
            return self.fast.encode_ordinary(part)
        self._library = self._library or Tokenizer.from_str(self.file)
        return self._library.encode(part, add_special_tokens=False).ids

    def encoded(self, parts: list[str], plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all fragments, and where in them each one's begin and how many
        they are. Those from a space to a word's end are encoded in one text,
        which no token crosses, and told apart by the bytes that tokens cover.
        ``plain`` reads special strings as ordinary text."""
        whole = "".join(parts)
        special = [] if plain else [s for s in self.special if s in whole]
        joined = np.array([p[:1] == " " and not p[-1].isspace() for p in parts], bool)
        for s in special:
            joined &= [s not in p for p in parts]
        ids = np.array(self.fast.encode_ordinary("".join([p for p, j in zip(parts, joined) if j])), np.uint32)
        ends = np.cumsum([len(p.encode()) for p, j in zip(parts, joined) if j])
        ends = np.searchsorted(np.cumsum(self.size[ids]), ends, "right")
        rest = [self._alone(p, plain) for p, j in zip(parts, joined) if not j]
        size = np.empty(len(parts), np.int64)
        size[joined], size[~joined] = np.diff(ends, prepend=0), [len(r) for r in rest]
        start = np.empty(len(parts), np.int64)
        start[joined] = ends - size[joined]
        start[~joined] = len(ids) + np.cumsum(size[~joined]) - size[~joined]
        return np.concatenate([ids, np.array([i for r in rest for i in r], np.uint32)]), start, size

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text and ``end_id``, all texts in one array, and how
        many ids each text has. Null texts are empty."""
        words, numbers, first = numbered(texts, self.special)
        # A text's first fragment has no space before it.
        begin, at = np.unique(numbers[first[:-1]], return_inverse=True)
        parts = [*(words[i] for i in begin), *(" " + w for w in words)]
        numbers = numbers + len(begin)
        numbers[first[:-1]] = at
        ids, start, size = self.encoded(parts)
        ids, start, size = np.append(ids, np.uint32(end_id)), np.append(start, len(ids)), np.append(size, 1)
        tokens = sums(size[numbers], first) + 1
        numbers = np.insert(numbers, first[1:], len(parts))
        return ids[runs(start[numbers], size[numbers])], tokens


@lru_cache(maxsize=1)
def byte_pairs(tokenizer_json: str) -> BytePairs:
    return BytePairs(tokenizer_json)
