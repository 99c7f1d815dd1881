"""Dealing rows out to tasks whose size doesn't depend on the size of the input.

Action facts compress to a few bytes a row, so one part of a file holds millions
of rows, and a fixed number of shuffle partitions grows with the table. Where
nearly every row is a group of its own, an aggregation would keep all of these
rows in memory at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of input files for one task: about half a million action rows.
TASK_BYTES = 4 << 20

#: Most rows of a few plain numbers that are sent to every executor: about 200 MB there.
FEW_ROWS = 2_000_000


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from, 0 if there are none."""
    spark = df.sparkSession
    conf, path = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = [path(f) for f in df.inputFiles()]
    return sum(f.getFileSystem(conf).getFileStatus(f).getLen() for f in files)


def spread(df: DataFrame, *keys: "str | Column", weight: int = 1, source: "DataFrame | None" = None) -> DataFrame:
    """Bring rows of equal ``keys`` together, in more tasks the larger the input
    is. A later ``groupBy`` of these and further columns needs no other shuffle.
    ``weight`` is how many times as many tasks are needed, as each makes more of a row.
    ``source`` is what ``df`` was made from, if its size is quicker to find.

    The number is given to Spark, which would otherwise merge tasks by their
    compressed size. It is left to Spark for rows that aren't read from files."""
    size = input_bytes(df if source is None else source)
    if not size:
        return df.repartition(*keys)
    return df.repartition(max(size * weight // TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism), *keys)


def few(keys: DataFrame) -> DataFrame:
    """Keys to join larger tables with. If they are counted to be few, they are
    sent to every executor and the larger tables needn't be shuffled. They
    should be read from files, where counting costs next to nothing."""
    return F.broadcast(keys) if keys.count() <= FEW_ROWS else keys
