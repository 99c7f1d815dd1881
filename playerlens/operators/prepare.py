"""Derived action columns: seniority and days between plays.

Both are computed from the distinct (player, day, game, game type) of the rows,
with windows ordered by day, then joined back to the rows on keys that include
the day. A hot player's rows are therefore spread over its days, and only its
distinct combinations meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.columns import is_play
from playerlens.operators.spread import spread
from playerlens.semantics import DEFAULT, KEY, Semantics


GAP_KEY = (*KEY, "day", "objgameid", "gametype")
GAPS = ("playerd2play", "playerd2playgame", "playerd2playgametype")


def seniority_by_day(actions: DataFrame) -> DataFrame:
    """One row per player and day with any row: days since the player's first
    day of any type (``seniority``) beside the delivered maximum."""
    days = actions.groupBy(*KEY, "day").agg(F.max("playerseniority").alias("delivered_max"))
    first = F.min("day").over(Window.partitionBy(*KEY))
    return days.select(
        *KEY,
        "day",
        F.datediff(F.col("day"), first).cast("int").alias("seniority"),
        F.col("delivered_max").cast("int").alias("delivered_max"),
    )


def play_gaps(actions: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Days between plays, per distinct (player, day, game, game type) of the
    play rows, ignoring any delivered gap columns.

    ``playerd2play``: days since the player's latest earlier play day;
    ``playerd2playgame`` / ``playerd2playgametype``: the same within the row's
    game / game type, NULL when that value is NULL.
    """
    play = spread(actions.where(is_play("type", semantics)).select(*GAP_KEY), *GAP_KEY).distinct()
    return _with_gaps(spread(play, *KEY).withColumn("_play", F.lit(True))).drop("_play")


def _with_gaps(tuples: DataFrame) -> DataFrame:
    """Add the gaps to distinct rows of :data:`GAP_KEY`, counted from the latest
    earlier day that is marked as ``_play``.

    All windows divide the players, so the rows are shuffled once; a player has
    at most one of them for each day, game and game type."""

    def gap(*within: str) -> Column:
        earlier = Window.partitionBy(*KEY, *within).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
        days = F.datediff("day", F.max(F.when(F.col("_play"), F.col("day"))).over(earlier)).cast("int")
        return F.when(F.col(within[0]).isNotNull(), days) if within else days

    return tuples.withColumns(dict(zip(GAPS, (gap(), gap("objgameid"), gap("gametype")))))


def derive_action_columns(rows: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Add ``playerseniority`` and the three play-gap columns to action rows
    that carry the player key, ``day``, ``type``, ``objgameid`` and ``gametype``.

    Seniority counts from the player's earliest day of any type. Gaps are set
    on play rows only and count from the latest strictly earlier play day
    (overall, same game, same game type).
    """
    play = is_play("type", semantics)
    # One narrow lookup, so the full rows are shuffled once.
    played = rows.select(*GAP_KEY, F.coalesce(play, F.lit(False)).alias("_play"))
    tuples = spread(played, *GAP_KEY).groupBy(*GAP_KEY).agg(F.max("_play").alias("_play"))
    seniority = F.datediff("day", F.min("day").over(Window.partitionBy(*KEY))).cast("int")
    lookup = _with_gaps(tuples).withColumn("playerseniority", seniority)
    found = lookup.select(*[F.col(c).alias(f"_{c}") for c in GAP_KEY], "playerseniority", *GAPS)
    same = [F.col(c) == F.col(f"_{c}") for c in (*KEY, "day")]
    same += [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("objgameid", "gametype")]
    return rows.join(found, same, "left").select(
        *rows.columns, "playerseniority", *[F.when(play, F.col(gap)).alias(gap) for gap in GAPS]
    )
