"""Which days hold an event id: an index beside the clean event table.

Events arrive again under their old id, and a correction may move one to another
day, so an upsert must find the days that its ids are stored in. The index keeps
(event_id, day) in buckets by a hash of the id; a delivery reads only the buckets
of its own ids instead of the ids of every event ever landed.

A row stays when its event moves on: it then names a day too many, which costs
a look at that day but never misses a version. Each upsert adds a file to the
buckets of its new ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.operators.partitions import table_exists

ID_BUCKETS = 64
DAY_COL = "event_day"
SCHEMA = f"event_id long, {DAY_COL} date, bucket int"


def index_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_ids"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(ID_BUCKETS)).cast("int")


def add_to_index(places: DataFrame, table_path: str) -> None:
    """Note where events are stored (event_id and event_day). Adding a place
    twice does no harm."""
    rows = places.select("event_id", DAY_COL).withColumn("bucket", _bucket())
    rows.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(index_path(table_path))


def indexed_places(ids: DataFrame, table_path: str, known: "Column | None" = None) -> DataFrame:
    """(event_id, event_day) of the ids that were ever stored, read from their
    buckets alone, without places for which ``known`` holds."""
    spark = ids.sparkSession
    if not table_exists(spark, index_path(table_path)):
        return spark.createDataFrame([], f"event_id long, {DAY_COL} date")
    buckets = [r[0] for r in ids.select(_bucket()).distinct().collect()]
    index = spark.read.schema(SCHEMA).parquet(index_path(table_path)).where(F.col("bucket").isin(buckets))
    if known is not None:
        index = index.where(~known)
    return index.join(ids.select("event_id"), "event_id", "left_semi").select("event_id", DAY_COL)
