"""Removal of passages that an earlier document already has, by doubling.

A window of words can only be repeated if the shorter windows inside it are. So
windows are first compared at a short length, and those repeated there, alone,
are extended to twice that length, until the wanted length is reached or none
survive. At the first length one window out of several is enough: of those
inside each longer window, the one with the least hash, which is the same
wherever the longer window stands.

Windows are compared as arrays of hashes in buckets. A bucket's size doesn't
depend on the corpus, as there are more of them for more text, and a window
enters it once for each slice of text, however many documents there have it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.tables import written
from playerlens.llm.words import Words, mix, slices, words

SHORTEST = 8
BUCKET_BYTES = 12_000_000
SLICE_BYTES = 2_000_000
ASKED = "bucket long, known boolean, docs binary, windows binary"
FOUND = "part long, docs binary, windows binary"


def lengths_up_to(n: int) -> list[int]:
    """Lengths that end at n, each at most twice the one before."""
    out = [n]
    while out[0] > SHORTEST:
        out.insert(0, -(-out[0] // 2))
    return out


def key(docs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """One number for a window of a document."""
    return mix(windows.astype(np.uint64) ^ mix(docs.astype(np.uint64) + np.uint64(1)))


class Windows:
    """Windows of the texts of one slice at a given length."""

    def __init__(self, w: Words, docs: np.ndarray, length: int):
        self.hashes, self.first = w.grams(length)
        self.count = np.diff(self.first)
        self.docs = np.repeat(docs, self.count)

    def inside(self, longer: Windows, by: int) -> np.ndarray:
        """Place here of the window that starts ``by`` words after each longer one."""
        return np.repeat(self.first[:-1] - longer.first[:-1], longer.count) + np.arange(len(longer.hashes)) + by

    def least_in(self, longer: Windows, spare: int) -> np.ndarray:
        """Place here of the window with the least hash in each longer one."""
        at = self.inside(longer, 0)
        best = at.copy()
        for k in range(1, spare + 1):
            better = self.hashes[at + k] < self.hashes[best]
            best[better] = at[better] + k
        return best


def ask(windows: np.ndarray, docs: np.ndarray, buckets: int, earlier: bool, short: bool) -> Iterator[tuple]:
    """Rows that ask the buckets which windows other documents have. What this
    slice shows by itself goes along as known."""
    order = np.lexsort((docs, windows))
    windows, docs = windows[order], docs[order]
    new = np.concatenate([[True], windows[1:] != windows[:-1]]) if len(order) else np.zeros(0, bool)
    single = new | np.concatenate([[True], docs[1:] != docs[:-1]]) if len(order) else new
    windows, docs, new = windows[single], docs[single], new[single]
    several = ~new if earlier else ~new | np.concatenate([~new[1:], [False]]) if len(new) else new
    bucket = (mix(windows) % np.uint64(buckets)).astype(np.int64)
    # Within a bucket of bounded size, half a hash is enough to pass over most.
    stored = (windows >> np.uint64(32)).astype(np.uint32) if short else windows
    # What is known needs no comparing: it goes to a group of its documents' part,
    # not to the bucket, which a very common window would fill.
    for known, rows, group in ((False, np.flatnonzero(new), bucket), (True, np.flatnonzero(several), buckets + part_of(docs, buckets))):
        rows = rows[np.lexsort((docs[rows], group[rows]))]
        cuts = np.flatnonzero(np.diff(group[rows], prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(rows)]):
            yield int(group[rows[a]]), known, docs[rows[a:b]].tobytes(), stored[rows[a:b]].tobytes()


def batch(rows: list[tuple], *types: pa.DataType, names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def shared(asked: DataFrame, parts: int, earlier: bool, short: bool) -> DataFrame:
    """Windows that another document has (``earlier``: one with a smaller
    doc_id), as arrays for each part of the documents."""
    dtype = np.uint32 if short else np.uint64

    def run(table: pa.Table) -> pa.Table:
        known = table["known"].to_numpy()
        sides = [(joined(t["docs"], np.int64), joined(t["windows"], dtype)) for t in (table.filter(pa.array(known)), table.filter(pa.array(~known)))]
        docs, windows = sides[1]
        order = np.lexsort((docs, windows))
        docs, windows = docs[order], windows[order]
        if len(docs):
            first = np.flatnonzero(np.concatenate([[True], windows[1:] != windows[:-1]]))
            size = np.diff(np.append(first, len(docs)))
            least, most = docs[first], docs[first + size - 1]
            keep = docs > np.repeat(least, size) if earlier else np.repeat(least < most, size)
            docs, windows = docs[keep], windows[keep]
        docs, windows = np.concatenate([sides[0][0], docs]), np.concatenate([sides[0][1], windows])
        part = part_of(docs, parts)
        order = np.lexsort((docs, part))
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
        rows = [(int(part[order[a]]), docs[order[a:b]].tobytes(), windows[order[a:b]].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(order)])]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("part", "docs", "windows"), columns, (pa.int64(), pa.binary(), pa.binary()))})

    return asked.groupBy("bucket").applyInArrow(run, FOUND)


def part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    """Part of each document; the SQL side uses pmod, which agrees."""
    return docs % parts


def remove_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove each word covered by a window of ``min_words`` words that also
    starts in a document with a smaller doc_id. Windows are judged on the texts
    as given. One row per row of ``docs``: doc_id, n_words, n_removed and text,
    the words left, joined by single spaces.

    Null and empty texts have no words. Repeated rows are one document; rows
    without a doc_id keep all words and take none from others."""
    docs = docs.select("doc_id", "text")
    lengths = lengths_up_to(min_words)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // BUCKET_BYTES | 1  # odd, so that ids in even steps spread too

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in slices(rows, limit=SLICE_BYTES):
                w, ids = words(part["text"]), part["doc_id"].to_numpy()
                short = Windows(w, ids, lengths[0])
                at = np.arange(len(short.hashes))
                if len(lengths) > 1:
                    at = np.unique(short.least_in(Windows(w, ids, lengths[1]), lengths[1] - lengths[0]))
                if asked := list(ask(short.hashes[at], short.docs[at], n, len(lengths) == 1, len(lengths) > 1)):
                    yield batch(asked, pa.int64(), pa.bool_(), pa.binary(), pa.binary(), names=["bucket", "known", "docs", "windows"])

    def survivors(found: pa.Table, level: int) -> np.ndarray:
        return np.unique(key(joined(found["docs"], np.int64), joined(found["windows"], np.uint32 if level == 0 and len(lengths) > 1 else np.uint64)))

    def extend(level: int):
        """Ask for windows of the next length where the shorter ones survived."""

        def run(texts: pa.Table, found: pa.Table) -> pa.Table:
            repeated, out = survivors(found, level - 1), []
            for rows in texts.to_batches():
                for part in slices(rows, limit=SLICE_BYTES):
                    w, ids = words(part["text"]), part["doc_id"].to_numpy()
                    short, long = (Windows(w, ids, lengths[k]) for k in (level - 1, level))
                    stored = short.hashes >> np.uint64(32) if level == 1 else short.hashes
                    alive = np.isin(key(short.docs, stored), repeated)
                    spare = lengths[level] - lengths[level - 1]
                    if level == 1:
                        keep = alive[short.least_in(long, spare)]
                    else:
                        keep = alive[short.inside(long, 0)] & alive[short.inside(long, spare)]
                    out += ask(long.hashes[keep], long.docs[keep], n, level == len(lengths) - 1, False)
            columns = zip(*out) if out else ([], [], [], [])
            return pa.table(
                {k: pa.array(c, t) for k, c, t in zip(("bucket", "known", "docs", "windows"), columns, (pa.int64(), pa.bool_(), pa.binary(), pa.binary()))}
            )

        return run

    def remove(texts: pa.Table, found: pa.Table) -> pa.Table:
        repeated, out = survivors(found, len(lengths) - 1), []
        for rows in texts.to_batches():
            for part in slices(rows, limit=SLICE_BYTES):
                w, ids = words(part["text"]), part["doc_id"].fill_null(-1).to_numpy()
                long = Windows(w, ids, min_words)
                hit = np.flatnonzero(np.isin(key(long.docs, long.hashes), repeated))
                # Word at which each window starts, then the words it covers.
                hit = (np.repeat(w.first[:-1] - long.first[:-1], long.count) + np.arange(len(long.hashes)))[hit]
                cover = np.zeros(len(w.start) + 1, np.int64)
                np.add.at(cover, hit, 1)
                np.add.at(cover, hit + min_words, -1)
                kept = np.cumsum(cover)[:-1] == 0
                data = w.data.tobytes()
                for i, doc_id in enumerate(part["doc_id"].to_pylist()):
                    a, b = w.first[i], w.first[i + 1]
                    mine = slice(a, b) if doc_id is None else np.flatnonzero(kept[a:b]) + a
                    left = [data[x:y] for x, y in zip(w.start[mine].tolist(), w.end[mine].tolist())]
                    out.append((doc_id, int(b - a), int(b - a) - len(left), b" ".join(left).decode()))
        columns = zip(*out) if out else ([], [], [], [])
        return pa.table({k: pa.array(c, t) for k, c, t in zip(("doc_id", "n_words", "n_removed", "text"), columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))})

    in_parts = docs.withColumn("part", F.pmod(F.col("doc_id"), F.lit(n)))
    known = docs.where("doc_id IS NOT NULL")
    found = written(shared(known.mapInArrow(first_level, ASKED), n, len(lengths) == 1, len(lengths) > 1), "repeats")
    for level in range(1, len(lengths)):
        asked = in_parts.where("doc_id IS NOT NULL").groupBy("part").cogroup(found.groupBy("part")).applyInArrow(extend(level), ASKED)
        found = written(shared(asked, n, level == len(lengths) - 1, False), "repeats")
    return in_parts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
