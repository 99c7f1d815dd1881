"""Tables written by partition (a day, or a bucket of players) whose touched
partitions are replaced whole.

Spark's dynamic overwrite replaces the partitions that get rows and leaves the
others alone, so a partition that a correction empties would keep its old rows.
:func:`replace_parts` therefore adds one row of NULLs to each replaced
partition, and readers skip rows whose key is NULL.

An overwrite that fails half-way can lose a partition. Tables whose new rows
depend on their old ones are first written in full beside the table
(:func:`stage`), and replaced from there. After a failure the staged rows are
still whole, and :func:`staged_rows` returns them until :func:`mark_applied`.
Tables that can be computed anew from others need no such copy: a note beside
the table (:func:`unfinished`) tells that this has to be done.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UNFINISHED, FINISHED = 0, 1


def _folder(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a written table is at ``path``: a folder holding data files or
    partition folders. (Dynamic partition overwrites leave no commit marker.)"""
    fs, folder = _folder(spark, path)
    if not fs.exists(folder):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(folder))


@contextmanager
def unfinished(spark: SparkSession, path: str) -> Iterator[None]:
    """Note beside the table at ``path`` that work on it is under way, until the
    work has succeeded."""
    _write_note(spark, path, UNFINISHED)
    yield
    _write_note(spark, path, FINISHED)


def _note(spark: SparkSession, path: str):
    return _folder(spark, f"{path.rstrip('/')}_state")


def _write_note(spark: SparkSession, path: str, state: int) -> None:
    fs, note = _note(spark, path)
    out = fs.create(note, True)
    out.write(state)
    out.close()


def is_unfinished(spark: SparkSession, path: str) -> bool:
    """Whether work on the table at ``path`` was begun and has not succeeded."""
    fs, note = _note(spark, path)
    if not fs.exists(note):
        return False
    found = fs.open(note)
    state = found.read()
    found.close()
    return state != FINISHED


def part_values(spark: SparkSession, path: str, part: str) -> set[str]:
    """Values of the partitions that a table has, as its folders name them."""
    fs, folder = _folder(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(folder)]
    return {n.removeprefix(f"{part}=") for n in names if n.startswith(f"{part}=")}


def gathered(df: DataFrame, part: str) -> DataFrame:
    """Shuffle rows by partition value, so each lands in few files instead of one
    per task and value; with adaptive execution on, Spark splits a value that is
    too large for one task and merges small ones."""
    return df.hint("rebalance", part)


def write_parts(df: DataFrame, path: str, part: str) -> None:
    """Overwrite the partitions of ``part`` that ``df`` has rows for. Rows of a
    partition should lie together, staged that way or by :func:`gathered`."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .parquet(path)
    )


def replace_parts(df: DataFrame, path: str, part: str, values: list, staged: bool = False) -> None:
    """Make ``df`` the whole content of the partitions in ``values``, also of
    those it has no rows for. Rows read from :func:`staged_rows` lie together."""
    spark = df.sparkSession
    if values and table_exists(spark, path):
        blank = spark.createDataFrame([(v,) for v in values], df.select(part).schema)
        df = df.unionByName(blank, allowMissingColumns=True)
    write_parts(df if staged else gathered(df, part), path, part)


def _stage_path(path: str) -> str:
    return f"{path.rstrip('/')}_next"


def stage(df: DataFrame, path: str, part: str) -> DataFrame:
    """Write the rows meant for the table at ``path`` beside it, those of a
    partition together: this one shuffle serves the table and all that is
    derived from its partitions."""
    gathered(df, part).write.mode("overwrite").parquet(_stage_path(path))
    return df.sparkSession.read.parquet(_stage_path(path))


def staged_rows(spark: SparkSession, path: str) -> "DataFrame | None":
    """Completely staged rows that the table at ``path`` hasn't taken over."""
    fs, done = _folder(spark, f"{_stage_path(path)}/_SUCCESS")
    _, applied = _folder(spark, f"{_stage_path(path)}/_APPLIED")
    if not fs.exists(done) or fs.exists(applied):
        return None
    return spark.read.parquet(_stage_path(path))


def mark_applied(spark: SparkSession, path: str) -> None:
    fs, applied = _folder(spark, f"{_stage_path(path)}/_APPLIED")
    fs.create(applied, True).close()
