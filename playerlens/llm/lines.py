"""Removal of lines that many documents share, with levelled sorted runs.

The store keeps, for each line key, in how many documents it was seen, as runs
sorted by key. Every batch is anti-joined with the keys that the runs show to be
frequent and adds the others as one run; when a level has ``FANOUT`` runs they
are merged into one of the next level, so a key is rewritten only a few times
however many batches arrive. To clean documents, their lines are merge-joined
with the runs' frequent keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from xxhash import xxh3_128_digest

from playerlens.llm.tables import written
from playerlens.operators.partitions import table_exists
from playerlens.session import run_folder

FANOUT = 4
SPACE = b" \t\n\v\f\r"
RUN_SCHEMA = "key binary, n_docs long"


def line_key(line: bytes) -> bytes:
    """128-bit key of a line without white space at its ends and in lower case
    (A-Z only); empty if nothing is left."""
    line = line.strip(SPACE).lower()
    return xxh3_128_digest(line) if line else b""


def line_keys(docs: DataFrame) -> DataFrame:
    """The distinct line keys of each document (doc_id, key)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                found = {line_key(x) for x in (text or b"").split(b"\n")} - {b""}
                keys += sorted(found)
                ids += [doc_id] * len(found)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(run, "doc_id long, key binary")


class LineRuns:
    """Levels of sorted runs below one folder. A store that is there already is
    opened again. Keys count as frequent from ``min_docs`` documents on."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int):
        self.spark, self.folder, self.min_docs = spark, folder, min_docs
        self.levels: list[list[str]] = []
        self._made = 0
        if table_exists(spark, f"{folder}/lists"):
            lists = spark.read.parquet(f"{folder}/lists")
            last = lists.orderBy(F.desc("made")).first()
            self._made, self.levels = last["made"], [list(x) for x in last["levels"]]

    def _write(self, counts: DataFrame, level: int) -> None:
        self._made += 1
        # Runs of an addition that failed aren't listed and may be in the way.
        path = f"{self.folder}/level-{level}-run-{self._made}-{uuid.uuid4().hex[:8]}"
        counts.sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            merged, self.levels[level] = self._read(self.levels[level]), []
            self._write(merged, level + 1)

    def _read(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema(RUN_SCHEMA).parquet(*paths)
        return runs.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (doc_id, key) of documents that aren't in the store.
        Keys that the runs already show to be frequent are left out: they stay
        frequent, and boilerplate is neither counted nor stored again."""
        if self.levels:
            keys = keys.join(self.frequent(), "key", "left_anti")
        self._write(keys.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs")), 0)
        listed = self.spark.createDataFrame([(self._made, self.levels)], "made int, levels array<array<string>>")
        listed.coalesce(1).write.mode("append").parquet(f"{self.folder}/lists")

    def frequent(self) -> DataFrame:
        """Keys seen in at least ``min_docs`` documents over all runs."""
        paths = [p for level in self.levels for p in level]
        if not paths:
            return self.spark.createDataFrame([], "key binary")
        return self._read(paths).where(F.col("n_docs") >= self.min_docs).select("key")


def batches_by_id(keys: DataFrame, n: int) -> list[DataFrame]:
    """All rows in ``n`` batches by ranges of doc_id, the order of arrival."""
    low, high = keys.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return []
    edges = [low + (high + 1 - low) * i // n for i in range(n + 1)]
    return [keys.where(F.col("doc_id").between(a, b - 1)) for a, b in zip(edges, edges[1:]) if a < b]


def drop_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = FANOUT) -> DataFrame:
    """Drop every line whose key is found in at least ``min_docs`` documents,
    from all documents, and join the others by \\n.

    Adds n_lines (before) and n_dropped; columns of these names are replaced.
    Blank lines have no key and stay. A null or empty text is one empty line.
    Rows without a doc_id count as no document but lose common lines of none.
    Repeated rows count as one document."""
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    keys = written(line_keys(docs), "line-keys")
    runs = LineRuns(spark, run_folder(spark, "line-runs"), min_docs)
    for batch in batches_by_id(keys, batches):
        runs.add(batch)
    common = keys.join(runs.frequent(), "key").groupBy("doc_id").agg(F.collect_set("key").alias("_common"))
    names = [*docs.columns, "n_lines", "n_dropped"]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, before, dropped = [], [], []
            for text, common in zip(part["text"].to_pylist(), part["_common"].to_pylist()):
                lines = (text or "").split("\n")
                kept = lines
                if common:
                    common = set(common)
                    kept = [x for x in lines if line_key(x.encode()) not in common]
                texts.append("\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(before, pa.int32()), "n_dropped": pa.array(dropped, pa.int32())}
            yield pa.record_batch([new[n] if n in new else part[n] for n in names], names=names)

    schema = StructType([*docs.schema.fields, *(StructField(n, IntegerType()) for n in names[-2:])])
    return docs.join(common, "doc_id", "left").select(*docs.columns, "_common").mapInArrow(run, schema)
