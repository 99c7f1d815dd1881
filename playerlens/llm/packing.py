"""Best-fit packing of tokenized documents into fixed-length sequences.

The plan is made over counts of lengths, not over documents: there are at most
``capacity`` lengths, so best fit runs on the driver in bounded memory however
many documents there are. It yields slots: for a length, a range of ranks and
the sequences and offsets they go to. Documents then take their slots by
joining on their rank among the pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlens.llm.byte_pairs import byte_pairs
from playerlens.llm.fragments import CHUNK_BYTES, runs
from playerlens.llm.tables import written
from playerlens.llm.words import slices

CAPACITY = 1024
PIECE_SCHEMA = "task int, number long, doc_id long, piece int, start long, length int, ids binary"
SLOT_SCHEMA = "length int, first_rank long, slots long, first_sequence long, offset long"


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize each document, add ``end_id`` and cut what is longer than
    ``capacity`` into pieces of that length, of which the first may be shorter.
    The ids of a piece are little-endian numbers of four bytes each.

    ``number`` counts the pieces of each length within a task, from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = byte_pairs(tokenizer_json), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, limit=CHUNK_BYTES):
                ids, tokens = encoder.ids(part["text"], end_id)
                # Pieces of each text: the first takes what doesn't fill a piece.
                n = -(-tokens // capacity)
                text = np.repeat(np.arange(len(n)), n)
                piece = runs(np.zeros_like(n), n)
                begin = np.maximum(0, tokens[text] - (n[text] - piece) * capacity)
                length = tokens[text] - (n[text] - piece - 1) * capacity - begin
                order = np.argsort(length, kind="stable")
                found, at, times = np.unique(length[order], return_index=True, return_counts=True)
                number = np.empty(len(length), np.int64)
                number[order] = np.arange(len(length)) - np.repeat(at - seen[found], times)
                seen[found] += times
                cuts = 4 * np.concatenate([[0], np.cumsum(length)])
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(length), task, np.int32)), pa.array(number), part["doc_id"].take(pa.array(text)),
                        pa.array(piece.astype(np.int32)), pa.array(begin), pa.array(length.astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
                    ],
                    names=["task", "number", "doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECE_SCHEMA)


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths. Each row gives a length, the
    first rank, how many ranks, the first sequence and the offset in each:
    rank ``first + i`` goes to sequence ``first_sequence + i``.

    Sequences with the same room are ranges of numbers, handled as one."""
    slots, room, ranges, sequences = [], [], {}, 0

    def leave(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in ranges:
                ranges[free] = []
                insort(room, free)
            ranges[free].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(room, length)
            if at < len(room):
                free = room[at]
                first, n = ranges[free].pop()
                if not ranges[free]:
                    del ranges[free], room[at]
            else:
                free, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            used = min(n, left)
            slots.append((length, rank, used, first, capacity - free))
            leave(free - length, first, used)
            leave(free, first + used, n - used)
            rank, left = rank + used, left - used
    return slots


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its sequence and its offset there.

    ``pieces`` is a written table with the columns of :func:`token_pieces`. A
    piece's rank among those of its length is its number within its task plus
    the pieces of that length in the tasks before, so no piece is sorted or
    moved to be ranked. The counts of the tasks are a small table, whose size
    tells Spark whether it can be sent to the pieces."""
    spark = pieces.sparkSession
    groups = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    groups = written(groups.withColumn("before", before), "packing-counts")
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = (
        spark.createDataFrame(best_fit(counts, capacity), SLOT_SCHEMA)
        .groupBy("length")
        .agg(F.sort_array(F.collect_list(F.struct("first_rank", "first_sequence", "offset"))).alias("_slots"))
    )
    slot = F.element_at(F.filter("_slots", lambda s: s["first_rank"] <= F.col("_rank")), -1)
    return (
        pieces.join(groups.select("task", "length", "before"), ["task", "length"])
        .withColumn("_rank", F.col("before") + F.col("number"))
        # At most a few slots for each of ``capacity`` lengths, whatever the input.
        .join(F.broadcast(slots), "length")
        .withColumn("_slot", slot)
        .select(
            "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", F.crc32("ids").alias("ids_crc32"),
            (F.col("_slot.first_sequence") + F.col("_rank") - F.col("_slot.first_rank")).alias("sequence_id"),
            F.col("_slot.offset").alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best
    fit finds. One row per piece: doc_id, piece, start (tokens of the document
    before it), length, ids (four bytes each, little-endian), ids_crc32, sequence_id
    and offset: a sequence is the ids of its pieces in the order of their offsets.

    A null or empty text is just the end id. Repeated rows are packed as often
    as they come; an empty table gives no rows; further columns are ignored."""
    return packed(written(token_pieces(docs, tokenizer_json, end_id, capacity), "packing"), capacity)
