"""The JSON detail that client apps send with events, as typed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of JSON values by the first word of their type in Spark.
KINDS = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def _kind(value: Column) -> Column:
    word = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    out = F.lit("number")
    for first, kind in KINDS.items():
        out = F.when(word == first, kind).otherwise(out)
    return out


def with_fields(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events whose detail is one JSON object, with it as a VARIANT column
    ``fields``; events with a faulty detail, with a ``reason``).

    ``fields:device::string`` then reads a field in SQL. Names given twice, at
    any level, are a fault. Events without a detail have no fields."""
    # The parser stops after the first value. What follows it spoils at least one
    # of these two texts, unless it is white space.
    in_object = F.try_parse_json(F.concat(F.lit('{"x":'), "detail", F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), "detail", F.lit("]")))
    parsed = events.withColumn("fields", F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.x", "variant")))
    is_object = F.coalesce(_kind(F.col("fields")) == "object", F.lit(False))
    reason = F.when(F.col("fields").isNull(), "invalid_or_repeated_name").otherwise("not_an_object")
    good = parsed.where(F.col("detail").isNull() | is_object)
    bad = parsed.where(F.col("detail").isNotNull() & ~is_object).withColumn("reason", reason).drop("fields")
    return good, bad


def field_report(events: DataFrame) -> DataFrame:
    """One row per field of ``fields`` and kind of value: how many events have
    it and since when. ``n_types`` above 1 means that the field changes type."""
    each = events.select("ingest_ts", F.explode(F.col("fields").cast("map<string,variant>")).alias("field", "value"))
    kinds = each.groupBy("field", _kind(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ingest_ts").alias("first_ingest"), F.max("ingest_ts").alias("last_ingest")
    )
    types = kinds.groupBy("field").agg(F.count_if(F.col("json_type") != "null").alias("n_types"))
    return kinds.join(types, "field").select(*kinds.columns, "n_types")
