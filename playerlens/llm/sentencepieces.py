"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Each word keeps an agenda of its adjacent symbol pairs, ordered by the score
of the piece that a pair would form; the best pair (leftmost on a tie) is
merged until no pair forms a piece. Short words of an Arrow batch are merged
side by side in numpy, one merge per word and round; long ones use a heap.
In every batch a share of the new words is compared with the sentencepiece
library; should they differ, the library encodes that batch.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from playerlens.llm.memo import Memo
from playerlens.llm.words import slices

SPACE = "▁"
LONG_WORD = 48
CHECKED = 8
_NONE = np.iinfo(np.int64).max


class MergeEncoder:
    """Encoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = lib = SentencePieceProcessor(model_proto=model)
        ids = range(lib.vocab_size())
        if any(lib.is_unused(i) for i in ids):
            raise ValueError("models with unused pieces aren't supported")
        plain = {lib.id_to_piece(i): i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in plain):
            raise ValueError("pieces must not continue past a space")
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = lib.unk_id()
        # What each id stands for, and the words that don't come back whole.
        self.spelled = [bytes([int(lib.id_to_piece(i)[3:-1], 16)]) if lib.is_byte(i) else lib.id_to_piece(i).encode() for i in ids]
        self.lossy: dict[str, str] = {}
        # Symbols: the pieces under their ids, then the remaining characters.
        self.pieces = len(ids)
        by_score = sorted({lib.get_score(i) for i in plain.values()}, reverse=True)
        place = {s: r for r, s in enumerate(by_score)}
        self.of_char = np.arange(0x110000, dtype=np.int64) + self.pieces
        for p, i in plain.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        symbol = {**{c: int(self.of_char[ord(c)]) for p in plain for c in p}, **plain}
        pairs = {
            symbol[p[:k]] << 32 | symbol[p[k:]]: (place[lib.get_score(i)], i)
            for p, i in plain.items()
            for k in range(1, len(p))
            if p[:k] in symbol and p[k:] in symbol
        }
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.places, self.merged = np.array([pairs[int(k)] for k in self.keys], np.int64).reshape(-1, 2).T

    def merge_long(self, symbols: list[int]) -> list[int]:
        """One word: a heap holds the agenda, links keep the neighbours."""
        n = len(symbols)
        before, after, sym = list(range(-1, n - 1)), [*range(1, n), -1], list(symbols)
        agenda: list[tuple[int, int, int, int]] = []

        def propose(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (found := self.pairs.get(sym[a] << 32 | sym[b])):
                heapq.heappush(agenda, (found[0], a, b, sym[a] << 32 | sym[b]))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, a, b, key = heapq.heappop(agenda)
            if sym[a] < 0 or sym[b] < 0 or after[a] != b or sym[a] << 32 | sym[b] != key:
                continue
            sym[a], sym[b], after[a] = self.pairs[key][1], -1, after[b]
            if after[b] >= 0:
                before[after[b]] = a
            propose(before[a], a)
            propose(a, after[a])
        return [s for s in sym if s >= 0]

    def offers(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the order of scores, and id, of the piece each pair forms."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.places[at], _NONE), self.merged[at]

    def merge_short(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Many words side by side; ``word`` numbers the word of each symbol."""
        done = [(symbols[:0], word[:0])]
        place, piece = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        place[inner], piece[inner] = self.offers(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(place, first)
            over = np.repeat(best == _NONE, size)
            done.append((symbols[over], word[over]))
            head = np.flatnonzero((place == np.repeat(best, size)) & ~over)
            head = head[np.concatenate([[True], word[head[1:]] != word[head[:-1]]])] if len(head) else head
            symbols[head] = piece[head]
            over[head + 1] = True
            keep = ~over
            # Only pairs beside a merge change.
            head = (np.cumsum(keep) - 1)[head]
            symbols, word, place, piece = symbols[keep], word[keep], place[keep], piece[keep]
            beside = np.concatenate([head, head[head > 0] - 1])
            beside = beside[beside < len(word) - 1]
            place[head] = _NONE
            beside = beside[word[beside] == word[beside + 1]]
            place[beside], piece[beside] = self.offers(symbols[beside], symbols[beside + 1])
        symbols, word = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def ids(self, symbols: list[int]) -> list[int]:
        """Characters without a piece become byte pieces, or the unknown id."""
        out: list[int] = []
        for s in symbols:
            if s < self.pieces:
                out.append(s)
            elif self.bytes[0] != self.unknown:
                out += [self.bytes[b] for b in chr(s - self.pieces).encode()]
            else:
                out.append(self.unknown)
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of normalized words, each by its own agenda."""
        size = np.array([len(w) for w in words], np.int64)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, word = self.of_char[chars], np.repeat(np.arange(len(words)), size)
        short = np.repeat(size <= LONG_WORD, size)
        merged, of = self.merge_short(symbols[short], word[short])
        cuts = np.searchsorted(of, np.arange(len(words) + 1)).tolist()
        merged = merged.tolist()
        out = [merged[a:b] for a, b in zip(cuts, cuts[1:])]
        start = np.cumsum(size) - size
        for i in np.flatnonzero(size > LONG_WORD):
            out[i] = self.merge_long(symbols[start[i] : start[i] + size[i]].tolist())
        return [self.ids(w) if w and max(w) >= self.pieces else w for w in out]

    def decode(self, ids: list[int]) -> str:
        """The text of one word's ids; the library says how unknown ones read."""
        if self.unknown in ids:
            return self.library.decode(ids)
        return b"".join([self.spelled[i] for i in ids]).decode(errors="replace")

    def checked(self, words: list[str]) -> list[str]:
        """Ids of each word, joined by commas. One word in ``CHECKED`` is also
        encoded by the library, all in one text, as no merge crosses the space
        before a word. If they differ, the whole batch is the library's."""
        own = self.encode_words(words)
        alone = [i for i, w in enumerate(words) if w[0] == SPACE and w[1:2] not in ("", SPACE)]
        some = alone[::CHECKED]
        if self.library.encode("".join([words[i] for i in some])[1:]) != [x for i in some for x in own[i]]:
            for i in alone:
                own[i] = self.library.encode(words[i][1:])
        for w, ids in zip(words, own):
            if (text := self.decode(ids)) != w:
                self.lossy[w] = text
        return [",".join(map(str, ids)) for ids in own]


def split_words(text: str) -> list[str]:
    """Words of a normalized text, each with the spaces before it. Pieces never
    continue past a space, so no merge crosses these cuts."""
    if SPACE * 2 in text or text[:1] != SPACE or text[-1:] == SPACE:
        return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text)
    return [SPACE + w for w in text[1:].split(SPACE)]


@lru_cache(maxsize=2)
def _memo(model: bytes) -> tuple[MergeEncoder, Memo]:
    encoder = MergeEncoder(model)
    return encoder, Memo(encoder.checked)


def encode_texts(texts: list[str | None], model: bytes) -> Iterator[tuple[str, str]]:
    """For each text, its ids (decimal, joined by commas) and the text decoded
    from them. Ids are decoded once per distinct word; those that give the word
    itself back, as nearly all do, aren't kept a second time."""
    encoder, memo = _memo(model)
    split = [split_words(t) for t in encoder.library.normalize([t or "" for t in texts])]
    memo.learn(split)
    for words in split:
        text = "".join([encoder.lossy.get(w, w) for w in words] if encoder.lossy else words).replace(SPACE, " ")
        # Decoding drops the space that encoding put before the text.
        yield ",".join([memo[w] for w in words]), text[1:] if text[:1] == " " else text


def encoded_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every text: one row per document with the number of
    ids and the SHA-256 of the ids (decimal, joined by commas) and of the
    decoded text. Null and empty texts have no ids. Repeated rows are kept;
    further columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [
                    (ids.count(",") + bool(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (ids, text)))
                    for ids, text in encode_texts(part["text"].to_pylist(), model)
                ]
                n, ids, text = map(list, zip(*rows))
                yield pa.record_batch(
                    [part["doc_id"], pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(text, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
