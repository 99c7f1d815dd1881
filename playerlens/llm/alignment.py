"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes. Where a token of each ends at the same byte
they agree: such ends are found as the common keys of two dictionaries from end
to place, and in order they slice both lists of ids into groups. Tokens within
one group are linked. How many documents link two ids, over the whole corpus,
tells which id of one vocabulary stands for which of the other.

Documents are handled in chunks. A chunk's distinct words are aligned once; its
pairs of ids are counted over all chunks and come back to the chunk, so what is
joined is the distinct pairs of a chunk, not the links of every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playerlens.llm.byte_pairs import BytePairs
from playerlens.llm.fragments import numbered, runs, sums
from playerlens.llm.tables import written
from playerlens.llm.words import slices

SPACE = "▁"
WORDS_AT_ONCE = 30_000
CHUNK_BYTES = 4_000_000
CHUNK_SCHEMA = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, words binary, "
    "links binary, a array<int>, b array<int>, n_docs array<int>"
)
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each list lie before every end that both lists have."""
    place_a = {end: i for i, end in enumerate(a, 1)}
    place_b = {end: i for i, end in enumerate(b, 1)}
    ends = sorted(place_a.keys() & place_b.keys())
    return [place_a[e] for e in ends], [place_b[e] for e in ends]


def collapsed(ids: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, how often each occurs in it, and where each
    group begins (one entry more than groups)."""
    group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    key, times = np.unique(group << 32 | ids.astype(np.int64), return_counts=True)
    return key & 0xFFFFFFFF, times, np.searchsorted(key >> 32, np.arange(len(cuts)))


@dataclass(frozen=True)
class Aligned:
    """Aligned words. ``first`` says where the links of each word begin (one
    entry more than words); a link is the number of an (a, b) pair of ids and
    how many pairs of tokens have these ids. Words that a tokenizer doesn't give
    back byte by byte aren't ``whole``."""

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    first: np.ndarray
    pair: np.ndarray
    times: np.ndarray
    pairs: np.ndarray


class Aligner:
    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, self.b = BytePairs(tokenizer_json), SentencePieceProcessor(model_proto=model)
        lib = self.b

        def token(i: int) -> bytes:
            if lib.is_byte(i):
                return bytes([int(lib.id_to_piece(i)[3:-1], 16)])
            return b"" if lib.is_control(i) or lib.is_unknown(i) else lib.id_to_piece(i).replace(SPACE, " ").encode()

        self.space = lib.piece_to_id(SPACE)
        self.bytes_b = [token(i) for i in range(lib.vocab_size())]
        self.size_b = np.array([len(t) for t in self.bytes_b], np.int64)

    def align(self, words: list[str]) -> Aligned:
        """Align words, each read with a space before it, some at a time: lists
        and dictionaries take many times the memory of what is returned."""
        found = [self._align(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        pairs, pair = np.unique(np.concatenate([f.pairs for f in found]), return_inverse=True)
        moved = np.split(pair, np.cumsum([len(f.pairs) for f in found])[:-1])
        links = np.cumsum([0, *(len(f.pair) for f in found)])
        return Aligned(
            *(np.concatenate([getattr(f, name) for f in found]) for name in ("whole", "n_a", "n_b", "n_groups")),
            [g for f in found for g in f.groups],
            np.concatenate([*(f.first[:-1] + n for f, n in zip(found, links)), links[-1:]]),
            np.concatenate([m[f.pair] for m, f in zip(moved, found)]), np.concatenate([f.times for f in found]), pairs,
        )

    def _align(self, words: list[str]) -> Aligned:
        # A space alone is a token too, though the library drops it.
        found = [ids or [self.space] for ids in self.b.encode(words, num_threads=1)]
        table = self.bytes_b
        whole = np.array([b"".join([table[i] for i in ids]) == b" " + w.encode() for w, ids in zip(words, found)], bool)
        words = [w if ok else "" for w, ok in zip(words, whole.tolist())]
        ids_a, start, size = self.a.encoded([" " + w for w in words], plain=True)
        size = np.where(whole, size, 0)
        ids_a = ids_a[runs(start, size)]
        found = [ids if ok else [] for ids, ok in zip(found, whole.tolist())]
        ids_b = np.array([i for ids in found for i in ids], np.int64)
        n_b = np.array([len(ids) for ids in found], np.int64)
        # Every word ends a token of both, so groups never cross words.
        ends_a, ends_b = np.cumsum(self.a.size[ids_a]), np.cumsum(self.size_b[ids_b])
        cut_a, cut_b = ([0, *cuts] for cuts in common_ends(ends_a.tolist(), ends_b.tolist()))
        text_a, text_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        shown = [
            f"{','.join(text_a[i:j])}|{','.join(text_b[k:m])}" for i, j, k, m in zip(cut_a, cut_a[1:], cut_b, cut_b[1:])
        ]
        group = np.searchsorted(np.array(cut_a), np.concatenate([[0], np.cumsum(size)]))
        in_word = group.tolist()
        a, times_a, first_a = collapsed(ids_a, np.array(cut_a))
        b, times_b, first_b = collapsed(ids_b, np.array(cut_b))
        # Each distinct a of a group meets each distinct b of it.
        of_a = np.repeat(np.diff(first_b), np.diff(first_a))
        at_b = runs(np.repeat(first_b[:-1], np.diff(first_a)), of_a)
        pairs, pair = np.unique(np.repeat(a, of_a) << 32 | b[at_b], return_inverse=True)
        links = np.concatenate([[0], np.cumsum(np.diff(first_a) * np.diff(first_b))])
        return Aligned(
            whole, size, n_b, np.diff(group), [";".join(shown[i:j]) for i, j in zip(in_word, in_word[1:])],
            links[group], pair, np.repeat(times_a, of_a) * times_b[at_b], pairs,
        )


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, model)


def _documents_with(words: np.ndarray, first: np.ndarray, found: Aligned) -> np.ndarray:
    """In how many texts each pair of ids is linked, some texts at a time."""
    n_docs = np.zeros(len(found.pairs), np.int64)
    at = 0
    while at < len(first) - 1:
        to = max(at + 1, int(np.searchsorted(first, first[at] + 4 * WORDS_AT_ONCE, "right")) - 1)
        once = np.unique(np.repeat(np.arange(to - at), np.diff(first[at : to + 1])) << 32 | words[first[at] : first[to]])
        text, of = once >> 32, once & 0xFFFFFFFF
        n = np.diff(found.first)[of]
        once = np.unique(np.repeat(text, n) << 32 | found.pair[runs(found.first[of], n)])
        n_docs += np.bincount(once & 0xFFFFFFFF, minlength=len(n_docs))
        at = to
    return n_docs


def aligned_chunks(docs: DataFrame, tokenizer_json: str, model: bytes, show: Callable[[str], str] = str) -> DataFrame:
    """Align the documents of each chunk: a row per document, with the numbers of
    its words in the chunk, and one row per chunk (links is set) with the links
    of its words and in how many of its documents each pair of ids is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = _aligner(tokenizer_json, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, limit=CHUNK_BYTES):
                distinct, words, first = numbered(part["text"])
                found = aligner.align(distinct)
                empty = np.array([not t for t in np.asarray(part["text"].fill_null("").to_numpy(zero_copy_only=False))], bool)
                used = (sums(~found.whole[words], first) == 0) & ~empty
                size = np.where(used, np.diff(first), 0)
                words = words[runs(first[:-1], size)].astype(np.int64)
                first = np.concatenate([[0], np.cumsum(size)])
                n_links = sums(found.times, found.first)
                numbers, cuts, data = words.tolist(), first.tolist(), words.astype("<u4").tobytes()
                groups = [show(";".join([found.groups[w] for w in numbers[i:j]])) if j > i else "" for i, j in zip(cuts, cuts[1:])]
                n = part.num_rows
                yield pa.record_batch(
                    [
                        pa.array(np.full(n, chunk)), part["doc_id"],
                        *(pa.array(sums(x[words], first)) for x in (found.n_a, found.n_b, found.n_groups, n_links)),
                        pa.array(groups, pa.string()), pa.array([data[4 * i : 4 * j] for i, j in zip(cuts, cuts[1:])], pa.binary()),
                        pa.nulls(n, pa.binary()), *(pa.nulls(n, pa.list_(pa.int32())) for _ in range(3)),
                    ],
                    names=NAMES,
                )
                links = np.concatenate([[len(distinct)], found.first, found.pair, found.times]).astype("<i8")
                links = zlib.compress(links.tobytes(), 1)
                pairs = (found.pairs >> 32, found.pairs & 0xFFFFFFFF, _documents_with(words, first, found))
                yield pa.record_batch(
                    [
                        pa.array([chunk]), *(pa.nulls(1, pa.int64()) for _ in range(5)), pa.nulls(1, pa.string()), pa.nulls(1, pa.binary()),
                        pa.array([links], pa.binary()), *(pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in pairs),
                    ],
                    names=NAMES,
                )
                chunk += 1
                # Workers stay while the JVM goes on with the written chunks.
                pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, CHUNK_SCHEMA)


NAMES = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]


def pair_counts(chunks: DataFrame) -> DataFrame:
    """In how many documents ids a and b are linked (a, b, n_docs), and whether
    that is the most for a (best; several may be)."""
    pairs = chunks.where("links IS NOT NULL").select(F.inline(F.arrays_zip("a", "b", "n_docs")))
    counts = pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"))
    # One row per id of the first vocabulary at most.
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(F.broadcast(most), "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _with_counts(chunk: pa.Table, pairs: pa.Table) -> pa.Table:
    """Documents of one chunk with the counts of their links."""
    is_doc = chunk["links"].is_null()
    docs = chunk.filter(is_doc)
    data = np.frombuffer(zlib.decompress(chunk["links"].drop_null()[0].as_py()), "<i8")
    n_words = data[0]
    first, (pair, times) = data[1 : n_words + 2], np.split(data[n_words + 2 :], 2)
    place = pairs["place"].to_numpy()
    count, best = np.zeros((2, len(place)), np.int64)
    count[place], best[place] = pairs["n_docs"].to_numpy(), pairs["best"].to_numpy()
    words = docs["words"].to_pylist()
    begin = np.concatenate([[0], np.cumsum([len(w) // 4 for w in words])])
    words = np.frombuffer(b"".join(words), "<u4")
    for name, value in (("n_best", best), ("count_sum", count)):
        docs = docs.append_column(name, pa.array(sums(sums(value[pair] * times, first)[words], begin)))
    return docs.select([field.split()[0] for field in SCHEMA.split(", ")])


def align_tokenizers(docs: DataFrame, tokenizer_json: str, model: bytes, show: Callable[[str], str] = str) -> DataFrame:
    """Align a byte-level BPE tokenizer (a) with a SentencePiece one (b) on every
    whole text, read with a space before it. One row per row of ``docs``:

    n_a, n_b: tokens; n_groups: groups between common ends; groups: their ids,
    as ``a1,a2|b1;a3|b2,b3``, passed through ``show`` (such as a digest, when the
    ids themselves aren't needed); n_links: pairs of tokens within a group;
    n_best: links whose pair of ids is linked in the most documents for its a;
    count_sum: documents that link the pair, summed over the links.

    Null and empty texts, and texts that a tokenizer changes (such as those with
    a character that stands for a space), have no tokens: zeros and ''. An empty
    table gives no rows; further columns are ignored; repeated rows count each."""
    chunks = written(aligned_chunks(docs, tokenizer_json, model, show), "alignment")
    places = chunks.where("links IS NOT NULL").select(
        "chunk", F.posexplode(F.arrays_zip("a", "b")).alias("place", "pair")
    ).select("chunk", "place", "pair.a", "pair.b")
    counted = places.join(pair_counts(chunks), ["a", "b"]).select(F.col("chunk").alias("of"), "place", "n_docs", "best")
    rest = chunks.drop("a", "b", "n_docs")
    return rest.groupBy("chunk").cogroup(counted.groupBy("of")).applyInArrow(_with_counts, SCHEMA)
