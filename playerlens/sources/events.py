"""The raw event feed: declared schema, batch and stream readers.

The feed is read with its declared schema, never inferred, so a file with a
drifted or missing column fails or yields NULLs instead of silently changing
types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("playerid", T.LongType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("clientid", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("gameid", T.LongType()),
        T.StructField("gametype", T.StringType()),
        T.StructField("prod", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("win", T.DecimalType(18, 2)),
        T.StructField("detail", T.StringType()),
    ]
)

EVENT_COLUMNS = tuple(f.name for f in EVENTS_SCHEMA.fields)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The feed as a batch, with the declared schema."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(path)


def read_events_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of new Parquet files landing in ``path``."""
    reader = spark.readStream.schema(EVENTS_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
