"""From the raw event feed to action facts.

* :func:`ingest` lands a delivery: quarantine invalid rows, upsert the rest
  into the clean event table (one row per event id).
* :func:`actions_from_events` turns clean events into action facts with
  seniority and days-between-plays derived.
* :func:`merge_late_events` applies newly landed (late or corrected) events
  to the day-partitioned facts, rewriting only the days whose rows change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.operators.events import (
    DAY_COL,
    KEPT,
    NEW,
    OLD,
    ROLE,
    append_quarantine,
    read_clean,
    split_valid,
    upsert_events,
    with_event_day,
)
from playerlens.operators.partitions import (
    gathered,
    is_unfinished,
    part_values,
    replace_parts,
    table_exists,
    unfinished,
    write_parts,
)
from playerlens.operators.prepare import derive_action_columns
from playerlens.operators.spread import few
from playerlens.semantics import DEFAULT, KEY, Semantics
from playerlens.session import run_folder, together
from playerlens.sources.events import read_events

ACTION_COLUMNS = (
    "playerid", "customerid", "clientid", "event_id", "day", "type", "wherechannel", "objgameid", "objprod",
    "gametype", "magnvalconv", "magnwinconv", "playerseniority", "playerd2play", "playerd2playgame",
    "playerd2playgametype",
)

# Columns of an event that its action row takes over, apart from its day.
FACT_SOURCES = (*KEY, "event_id", "type", "channel", "gameid", "prod", "gametype", "amount", "win")


def ingest(
    spark: SparkSession, delivery: DataFrame, clean_path: str, quarantine_path: str, batch: str, refresh=None
) -> None:
    """Land one delivery of the feed (idempotent for a given ``batch``).
    ``refresh`` is that of :func:`upsert_events`."""
    valid, bad = split_valid(delivery)
    append_quarantine(bad, quarantine_path, batch)
    upsert_events(spark, valid, clean_path, refresh)


def actions_from_events(clean: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """One action row per clean event, with the UTC day, renamed columns and
    derived seniority and play gaps."""
    rows = with_event_day(clean).select(
        *KEY,
        "event_id",
        F.col(DAY_COL).alias("day"),
        "type",
        F.col("channel").alias("wherechannel"),
        F.col("gameid").alias("objgameid"),
        F.col("prod").alias("objprod"),
        "gametype",
        F.col("amount").alias("magnvalconv"),
        F.col("win").alias("magnwinconv"),
    )
    return derive_action_columns(rows, semantics).select(*ACTION_COLUMNS)


def write_actions(actions: DataFrame, path: str) -> None:
    write_parts(gathered(actions, "day"), path, "day")


def read_actions_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("playerid").isNotNull()).select(*ACTION_COLUMNS)


def merge_late_events(
    spark: SparkSession,
    delivery: DataFrame,
    clean_path: str,
    quarantine_path: str,
    facts_path: str,
    batch: str,
    semantics: Semantics = DEFAULT,
    also: "Callable[[DataFrame], None] | None" = None,
) -> None:
    """Apply a delivery of late or corrected events to the action facts.

    The events are landed first. Every player they touch, also one that a
    correction takes an event from, is re-derived from the clean table (a late
    early event shifts seniority and the next gaps), the re-derived rows are
    compared with the stored ones day by day, and only the day partitions where a
    row changes are rewritten. ``also`` refreshes further tables from the same
    staged rows at the same time, see :func:`upsert_events`.
    """

    def refresh(rows: DataFrame) -> None:
        steps = [lambda: _refresh_facts(spark, rows, clean_path, facts_path, semantics)]
        if also:
            steps.append(lambda: also(rows))
        together(spark, *steps)

    ingest(spark, delivery, clean_path, quarantine_path, batch, refresh)


def _refresh_facts(
    spark: SparkSession, rows: DataFrame, clean_path: str, facts_path: str, semantics: Semantics
) -> None:
    clean = read_clean(spark, clean_path)
    stored = _days_of(spark, facts_path, "day")
    if not stored or is_unfinished(spark, facts_path):
        _replace_facts(actions_from_events(clean, semantics), facts_path, stored)
        return
    derived = run_folder(spark, "derived")
    rows.where(F.col(ROLE) != KEPT).select(*KEY).distinct().write.parquet(f"{derived}/players")
    touched = few(spark.read.parquet(f"{derived}/players"))
    fresh = actions_from_events(clean.join(touched, list(KEY), "left_semi"), semantics)
    facts = read_actions_table(spark, facts_path)
    # Where events came, went or were corrected the facts change for certain; other days are compared.
    events = rows.withColumnRenamed(DAY_COL, "day")
    days = _changed_days(*(events.where(F.col(ROLE) == role) for role in (NEW, OLD)), FACT_SOURCES)
    others = (stored | _days_of(spark, clean_path, DAY_COL)) - days
    if others:
        fresh.write.parquet(f"{derived}/daily_action")
        fresh = spark.read.parquet(f"{derived}/daily_action")
        other = F.col("day").isin(others)
        before = facts.where(other).join(touched, list(KEY), "left_semi")
        days |= _changed_days(fresh.where(other), before, ACTION_COLUMNS)
    if not days:
        return
    keep = facts.where(F.col("day").isin(days)).join(touched, list(KEY), "left_anti")
    _replace_facts(keep.unionByName(fresh.where(F.col("day").isin(days))), facts_path, days)


def _days_of(spark: SparkSession, path: str, part: str) -> set[dt.date]:
    """Days that a table has partitions for."""
    return {dt.date.fromisoformat(d) for d in part_values(spark, path, part)} if table_exists(spark, path) else set()


def _replace_facts(actions: DataFrame, facts_path: str, days: set[dt.date]) -> None:
    """Replace these days. If that fails, the next merge derives all facts anew."""
    with unfinished(actions.sparkSession, facts_path):
        replace_parts(actions, facts_path, "day", sorted(days))


def _changed_days(now: DataFrame, before: DataFrame, columns: Sequence[str]) -> set[dt.date]:
    """Days on which the rows of two tables differ in these columns."""
    one, other = (_day_digests(t, columns) for t in (now, before))
    changed = one.exceptAll(other).select("day").union(other.exceptAll(one).select("day"))
    return {r[0] for r in changed.distinct().collect()}


def _day_digests(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per day, the number of rows and the sums of both halves of their 64-bit
    hashes, which differ (but for a chance of about 2^-64) if any row does."""
    # A hash passes over NULLs, so it is also told where they are.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return rows.select("day", row.alias("_h")).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.shiftright("_h", 32)).alias("high"),
        F.sum(F.col("_h").bitwiseAND(0xFFFFFFFF)).alias("low"),
    )


def ingest_folder(spark: SparkSession, feed_path: str, out: "str | None" = None) -> dict[str, str]:
    """Land a whole feed folder as one delivery; returns the table locations."""
    base = out or run_folder(spark, "ingest")
    paths = {"clean": f"{base}/clean_events", "quarantine": f"{base}/quarantine"}
    ingest(spark, read_events(spark, feed_path), paths["clean"], paths["quarantine"], "full")
    return paths
