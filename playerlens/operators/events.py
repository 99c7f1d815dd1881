"""Landing the event feed: validation, quarantine and upsert by event_id.

The clean event table is Parquet partitioned by the UTC day of ``event_ts``.
An upsert finds earlier versions through an index of ids
(:mod:`playerlens.operators.event_index`), then reads only the day partitions that hold the incoming event ids or those
versions, picks one winner per event id, and replaces those partitions. The
new content of these days is first staged beside the table, together with the
versions it replaces, so an upsert that fails at any point is finished by the
next one. Re-running an upsert with rows it has already applied yields the same
table, because the winner rule is deterministic. One job at a time may write to
a clean table.

Winner rule per event id: greatest ``ingest_ts``; on a tie, the row that
sorts last by amount, win, type, channel, gameid, detail with NULLs first
(then by the remaining columns, so the choice never depends on row order).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.operators.event_index import DAY_COL, add_to_index, index_path, indexed_places
from playerlens.operators.partitions import (
    gathered,
    is_unfinished,
    mark_applied,
    part_values,
    replace_parts,
    stage,
    staged_rows,
    table_exists,
    unfinished,
    write_parts,
)
from playerlens.operators.spread import spread
from playerlens.sources.events import EVENT_COLUMNS, EVENTS_SCHEMA

# Order of the tie-break after ingest_ts, as the feed's owners define it.
TIE_BREAK = ("amount", "win", "type", "channel", "gameid", "detail")


def _reason() -> Column:
    return (
        F.when(F.col("playerid").isNull(), F.lit("playerid_null"))
        .when(F.col("event_ts").isNull(), F.lit("event_ts_null"))
        .when(F.col("event_ts") > F.col("ingest_ts"), F.lit("event_ts_after_ingest_ts"))
    )


def split_valid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` naming the failed check).

    A row is valid when playerid and event_ts are set and event_ts is not
    later than ingest_ts. Invalid rows are kept once per delivery.
    """
    tagged = events.withColumn("reason", _reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def latest_per_event(rows: DataFrame) -> DataFrame:
    """One row per event id by the winner rule.

    ``max`` over a struct compares field by field with NULLs lowest, which is
    exactly "sorts last, NULLs first".
    """
    return _latest(rows, "_w").select("event_id", "_w.*").select(*EVENT_COLUMNS)


def _latest(rows: DataFrame, name: str) -> DataFrame:
    """The winning version of each event id. Spark sorts rows to find the greatest
    struct, so they are dealt out first: few ids repeat, and whole rows would be
    sorted before the shuffle and again after it."""
    return spread(rows, "event_id").groupBy("event_id").agg(F.max(_version()).alias(name))


def _version() -> Column:
    """All columns but the id, in the order that decides between versions."""
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingest_ts", *TIE_BREAK)]
    return F.struct("ingest_ts", *TIE_BREAK, *rest)


def _utc_day(ts: Column) -> Column:
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def with_event_day(df: DataFrame) -> DataFrame:
    """UTC calendar day of ``event_ts``, independent of the session time zone."""
    return df.withColumn(DAY_COL, _utc_day(F.col("event_ts")))


CLEAN_SCHEMA = T.StructType(list(EVENTS_SCHEMA.fields) + [T.StructField(DAY_COL, T.DateType())])


# What a staged row is: a row of a touched day that stays as it was, the winner
# of an incoming event id, or an earlier version that is no longer valid.
ROLE = "role"
KEPT, NEW, OLD = "kept", "new", "old"
# Whether the day of a staged row held its event id before.
INDEXED = "indexed"


def _merged(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored events, one row per id, and incoming versions as rows with a role.
    Each side is shuffled once, however much of the table a delivery touches."""
    new = _latest(incoming, "_new")
    both = stored.select("event_id", _version().alias("_stored")).join(new, "event_id", "full_outer")
    latest = F.greatest("_stored", "_new")
    same_day = F.coalesce(_utc_day(F.col("_stored.event_ts")) == _utc_day(latest["event_ts"]), F.lit(False))
    role = F.when(F.col("_new").isNull(), KEPT).otherwise(NEW)
    winner = F.struct(latest.alias("_w"), role.alias(ROLE), same_day.alias(INDEXED))
    replaced = F.struct(F.col("_stored").alias("_w"), F.lit(OLD).alias(ROLE), F.lit(True).alias(INDEXED))
    again = F.col("_stored").isNotNull() & F.col("_new").isNotNull()
    rows = both.select("event_id", F.inline(F.when(again, F.array(winner, replaced)).otherwise(F.array(winner))))
    return with_event_day(rows.select("event_id", "_w.*", ROLE, INDEXED)).select(*EVENT_COLUMNS, DAY_COL, ROLE, INDEXED)


def upsert_events(
    spark: SparkSession,
    incoming: DataFrame,
    table_path: str,
    refresh: "Callable[[DataFrame], None] | None" = None,
) -> None:
    """Merge valid incoming rows into the clean table at ``table_path``.

    ``refresh`` brings derived tables up to date. It gets the staged rows, or those
    of a new table: the whole content of every touched day (``role`` kept or new)
    and the versions replaced (``role`` old). It may run again after a failure.
    """
    _finish_upsert(spark, table_path, refresh)
    if not table_exists(spark, table_path):
        _first_load(spark, incoming, table_path, refresh)
    else:
        current = _current(spark, table_path)
        if not table_exists(spark, index_path(table_path)):
            add_to_index(current, table_path)
        # The day list is bounded by the calendar, so it is brought to the
        # driver and turned into a literal filter that prunes the scan to those
        # day partitions for the full rows.
        days = _days(with_event_day(incoming))
        # Days that are read anyway need no look into the index.
        if part_values(spark, table_path, DAY_COL) - {str(d) for d in days}:
            earlier = indexed_places(incoming.select("event_id"), table_path, F.col(DAY_COL).isin(days))
            days += _days(earlier)
        stage(_merged(current.where(F.col(DAY_COL).isin(days)), incoming), table_path, DAY_COL)
        _finish_upsert(spark, table_path, refresh)


def _first_load(spark: SparkSession, incoming: DataFrame, table_path: str, refresh) -> None:
    """Write a new table. There is nothing to lose, so nothing is staged: if the
    write fails, landing the delivery again completes it. The index is built when
    first needed."""
    rows = gathered(with_event_day(latest_per_event(incoming)), DAY_COL)
    if refresh is None:
        write_parts(rows, table_path, DAY_COL)
        return
    with unfinished(spark, table_path):
        write_parts(rows, table_path, DAY_COL)
        _refresh_all(spark, table_path, refresh)


def _refresh_all(spark: SparkSession, table_path: str, refresh) -> None:
    if table_exists(spark, table_path):
        refresh(_current(spark, table_path).withColumns({ROLE: F.lit(NEW), INDEXED: F.lit(False)}))


def _finish_upsert(spark: SparkSession, table_path: str, refresh) -> None:
    if refresh and is_unfinished(spark, table_path):
        with unfinished(spark, table_path):
            _refresh_all(spark, table_path, refresh)
    rows = staged_rows(spark, table_path)
    if rows is None:
        return
    # Before the table changes: an id may be indexed too early, never too late.
    add_to_index(rows.where(~F.col(INDEXED)), table_path)
    stays = F.col(ROLE) != OLD
    emptied = [r[0] for r in rows.groupBy(DAY_COL).agg(F.max(stays).alias("_stays")).where("NOT _stays").collect()]
    replace_parts(rows.where(stays).drop(ROLE, INDEXED), table_path, DAY_COL, emptied, staged=True)
    if refresh:
        refresh(rows)
    mark_applied(spark, table_path)


def _days(rows: DataFrame) -> list:
    return [r[0] for r in rows.select(DAY_COL).distinct().collect()]


def _current(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(table_path).where(F.col("playerid").isNotNull())


def append_quarantine(bad: DataFrame, path: str, batch: str) -> None:
    """Write one delivery's invalid rows under ``batch``; rewriting the same
    batch replaces it, so a retried batch is not counted twice."""
    bad.withColumn("batch", F.lit(str(batch))).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch").parquet(path)


def read_clean(spark: SparkSession, table_path: str) -> DataFrame:
    return _current(spark, table_path).select(*EVENT_COLUMNS)
