"""Token counts of greedy longest-match word pieces in one linear pass.

The vocabulary is a trie. Where a word leaves the trie, the failure link of
the node leads on to the node of what remains after the longest pieces are
taken off, and the node holds how many pieces that took. Counting thus reads
each character once, never goes back and builds no pieces.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from playerlens.llm.memo import Memo
from playerlens.llm.words import slices

END = "</w>"


class PieceCounter:
    """Counts pieces of words over ``vocabulary``: pieces that end a word carry
    the suffix ``</w>``, the others may stand anywhere before its end.

    A character without a piece of its own makes the word one unknown token."""

    def __init__(self, vocabulary: list[str]):
        # Nodes by number: transitions, failure link (-1: none), popped pieces.
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in vocabulary:
            node = 0
            for c in [*piece.removesuffix(END), *[END] * piece.endswith(END)]:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][c]
            whole[node] = True
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for c, child in self.next[node].items():
                if whole[child]:
                    self.fail[child], self.popped[child] = 0, 1
                else:
                    # Take pieces off the parent until c can follow.
                    at, popped = self.fail[node], self.popped[node]
                    while at >= 0 and c not in self.next[at]:
                        popped += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[child], self.popped[child] = self.next[at][c], popped
                queue.append(child)

    def count(self, word: str) -> int:
        """Pieces of one word; 1 if it can't be built from pieces."""
        step, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for c in [*word, END]:
            while c not in step[node]:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = step[node][c]
        while node > 0:
            total += popped[node]
            node = fail[node]
        return total if node == 0 else 1


def vocabulary_of(tokenizer_json: str) -> list[str]:
    """Pieces of a tokenizer file whose pieces end words with ``</w>``."""
    parsed = json.loads(tokenizer_json)
    model, special = parsed["model"], {t["content"] for t in parsed.get("added_tokens", ())}
    if model.get("end_of_word_suffix") != END:
        raise ValueError(f"the vocabulary must mark the ends of words with {END}")
    return [p for p in model["vocab"] if p not in special]


@lru_cache(maxsize=2)
def _memo(tokenizer_json: str) -> Memo:
    counter = PieceCounter(vocabulary_of(tokenizer_json))
    # These vocabularies write each byte of UTF-8 as a printable character.
    table = dict(enumerate(byte_characters()))
    return Memo(lambda words: [counter.count(w.encode().decode("latin-1").translate(table)) for w in words])


@lru_cache(maxsize=1)
def byte_characters() -> tuple[str, ...]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return tuple(chr(b if b in shown else next(rest)) for b in range(256))


def token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Words and greedy pieces of every whole text, one row per row of ``docs``.

    Words are lower-cased and end at white space. Null and empty texts count 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _memo(tokenizer_json)
        for batch in batches:
            for part in slices(batch):
                split = [(t or "").lower().split() for t in part["text"].to_pylist()]
                memo.learn(split)
                yield pa.record_batch(
                    [
                        part["doc_id"],
                        pa.array([len(w) for w in split], pa.int64()),
                        pa.array([sum([memo[x] for x in w]) for w in split], pa.int64()),
                    ],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
