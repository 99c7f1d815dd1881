"""Continuous landing of the event feed and the tables kept current from it.

One Structured Streaming query reads new feed files with the declared
schema. Each micro-batch, in ``foreachBatch``:

1. invalid rows go to the quarantine under the batch id (a replayed batch
   overwrites its own quarantine slice, so nothing is counted twice);
2. valid rows are upserted into the clean event table by event id;
3. the derived tables are refreshed for what the batch touched, including the
   days and players that a correction takes an event from:
   * ``player_day``: per player and UTC day totals (amount, win, events, and
     play-only amount, win and events), rewritten for the touched days;
   * ``brand_day``: per brand and UTC day play revenue, for the touched days;
   * ``day_sessions``: play sessions within each UTC day, for the touched days;
     reading them joins those that go on past midnight;
   * ``players``: lifetime play wager, play days and last play day,
     recomputed from ``player_day`` for the touched buckets of players.

Every refresh recomputes whole groups from clean events instead of adding
deltas, so late events and corrections are applied exactly whenever they
land and no watermark drops anything. What a batch touches is staged before
any table changes (see :func:`playerlens.operators.events.upsert_events`), so a
batch that fails at any step is finished when the query restarts. Progress is
checkpointed under the shared folder; a restarted query resumes after the last
committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playerlens.functions.columns import is_play
from playerlens.operators.events import (
    DAY_COL,
    KEPT,
    OLD,
    ROLE,
    with_event_day,
)
from playerlens.operators.partitions import replace_parts
from playerlens.operators.spread import spread
from playerlens.plans.event_jobs import ingest
from playerlens.semantics import DEFAULT, KEY, Semantics
from playerlens.sources.events import read_events_stream

#: Longest pause within a play session.
SESSION_GAP = "INTERVAL 30 MINUTES"


@dataclass(frozen=True)
class FeedTables:
    """Locations of the tables one feed stream maintains.

    ``players`` is kept in ``buckets`` partitions by a hash of the player key;
    the number is fixed for the life of the table.
    """

    base: str
    buckets: int = 32

    @property
    def clean(self) -> str:
        return f"{self.base}/clean_events"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def player_day(self) -> str:
        return f"{self.base}/player_day"

    @property
    def brand_day(self) -> str:
        return f"{self.base}/brand_day"

    @property
    def day_sessions(self) -> str:
        return f"{self.base}/day_sessions"

    @property
    def players(self) -> str:
        return f"{self.base}/players"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"


def player_day_totals(clean: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Per player and UTC day: totals over all types and over play events."""
    play = is_play("type", semantics)
    return with_event_day(clean).groupBy(*KEY, F.col(DAY_COL).alias("day")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("win").cast("decimal(28,2)").alias("win"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(play, F.coalesce(F.col("amount"), F.lit(0))).otherwise(F.lit(0)))
        .cast("decimal(28,2)")
        .alias("play_amount"),
        F.sum(F.when(play, F.coalesce(F.col("win"), F.lit(0))).otherwise(F.lit(0)))
        .cast("decimal(28,2)")
        .alias("play_win"),
        F.count(F.when(play, F.lit(1))).alias("play_events"),
    )


def brand_day_totals(clean: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Per brand and UTC day with play: active players, wagered, won, revenue."""
    return brand_days(player_day_totals(clean, semantics))


def brand_days(player_day: DataFrame) -> DataFrame:
    """:func:`brand_day_totals` from the totals per player and day."""
    agg = player_day.where("play_events > 0").groupBy("clientid", "day").agg(
        F.count("customerid").alias("active_players"),
        F.sum("play_amount").cast("decimal(28,2)").alias("wagered"),
        F.sum("play_win").cast("decimal(28,2)").alias("won"),
    )
    return agg.select(
        "clientid",
        "day",
        F.col("active_players").cast("bigint").alias("active_players"),
        "wagered",
        "won",
        (F.col("wagered") - F.col("won")).cast("decimal(28,2)").alias("ggr"),
    )


def _joined_sessions(parts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Join sessions, or single events, of a player while each begins at most
    :data:`SESSION_GAP` after the end of the one before."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("session_start") <= before + F.expr(SESSION_GAP), 0).otherwise(1)
    numbered = parts.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_events").alias("n_events"),
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("wagered", "won")],
    ).drop("_session")


def day_sessions(clean: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Play sessions of each player within each UTC day."""
    events = with_event_day(clean).where(is_play("type", semantics)).select(
        *KEY, F.col(DAY_COL).alias("day"), F.col("event_ts").alias("session_start"), F.col("event_ts").alias("session_end"),
        F.lit(1).cast("long").alias("n_events"),
        *[F.coalesce(a, F.lit(0).cast("decimal(18,2)")).alias(b) for a, b in (("amount", "wagered"), ("win", "won"))],
    )
    # Events of a player's day meet once, each as a session of its own.
    return _joined_sessions(spread(events, *KEY, "day"), (*KEY, "day"))


def player_running_kpis(player_day: DataFrame) -> DataFrame:
    """Per player: lifetime play wager, play days and last play day."""
    played = F.col("play_events") > 0
    return player_day.groupBy(*KEY).agg(
        F.sum("play_amount").cast("decimal(28,2)").alias("wagConv_hist"),
        F.count(F.when(played, F.lit(1))).cast("bigint").alias("nday_hist"),
        F.max(F.when(played, F.col("day"))).alias("maxdate"),
    )


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int")


def _refresh(spark: SparkSession, tables: FeedTables, rows: DataFrame, semantics: Semantics) -> None:
    # Only the touched days and buckets, both short lists, reach the driver.
    days = [r[0] for r in rows.select(DAY_COL).distinct().collect()]
    if not days:
        return
    clean = rows.where(F.col(ROLE) != OLD)
    replace_parts(player_day_totals(clean, semantics), tables.player_day, "day", days)
    player_day = _filled(spark.read.parquet(tables.player_day), "playerid")
    replace_parts(brand_days(player_day.where(F.col("day").isin(days))), tables.brand_day, "day", days)
    replace_parts(day_sessions(clean, semantics), tables.day_sessions, "day", days)
    bucket = _bucket(tables.buckets)
    touched = [r[0] for r in rows.where(F.col(ROLE) != KEPT).select(bucket).distinct().collect()]
    players = player_running_kpis(player_day.where(bucket.isin(touched))).withColumn("bucket", bucket)
    replace_parts(players, tables.players, "bucket", touched)


def _filled(df: DataFrame, key: str) -> DataFrame:
    """Without the blank rows that stand for replaced partitions."""
    return df.where(F.col(key).isNotNull())


def process_batch(
    spark: SparkSession, tables: FeedTables, batch: DataFrame, batch_id: int, semantics: Semantics = DEFAULT
) -> None:
    """Apply one micro-batch of feed rows to every table."""
    ingest(
        spark, batch, tables.clean, tables.quarantine, str(batch_id),
        refresh=lambda rows: _refresh(spark, tables, rows, semantics),
    )


def start_feed_stream(
    spark: SparkSession,
    landing: str,
    tables: FeedTables,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    semantics: Semantics = DEFAULT,
) -> StreamingQuery:
    """Start (or resume) the feed stream from the ``landing`` folder."""
    stream = read_events_stream(spark, landing, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, tables, df, bid, semantics))
        .option("checkpointLocation", tables.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_player_day(spark: SparkSession, tables: FeedTables) -> DataFrame:
    rows = _filled(spark.read.parquet(tables.player_day), "playerid")
    return rows.select(*KEY, "day", "amount", "win", "events")


def read_brand_day(spark: SparkSession, tables: FeedTables) -> DataFrame:
    rows = _filled(spark.read.parquet(tables.brand_day), "active_players")
    return rows.select("clientid", "day", "active_players", "wagered", "won", "ggr")


def read_players(spark: SparkSession, tables: FeedTables) -> DataFrame:
    rows = _filled(spark.read.parquet(tables.players), "playerid")
    return rows.select(*KEY, "wagConv_hist", "nday_hist", "maxdate")


def read_play_sessions(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Play sessions, also past midnight. Only sessions of a day meet here, so a
    player has few rows, however many events."""
    rows = _filled(spark.read.parquet(tables.day_sessions), "playerid")
    return _joined_sessions(rows, KEY).select(*KEY, "session_start", "session_end", "n_events", "wagered", "won")


def read_play_days(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Play revenue per player and day beside that of the player's brand."""
    player = _filled(spark.read.parquet(tables.player_day), "playerid").where("play_events > 0")
    brand = read_brand_day(spark, tables).select(
        "clientid",
        "day",
        F.col("active_players").alias("brand_players"),
        F.col("wagered").alias("brand_wagered"),
        F.col("won").alias("brand_won"),
    )
    return player.join(brand, ["clientid", "day"]).select(
        *KEY,
        "day",
        F.col("play_amount").alias("wagered"),
        F.col("play_win").alias("won"),
        "brand_players",
        "brand_wagered",
        "brand_won",
    )
