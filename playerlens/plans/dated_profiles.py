"""Player profiles as they stood on given days.

The actions are first rolled up to one row per player and day. Every day asked
for is then a set of conditional sums over that table, so any number of days
needs one scan and one shuffle of the actions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.columns import is_play, to_date_lit
from playerlens.operators.events import DAY_COL, with_event_day
from playerlens.semantics import DEFAULT, KEY, Semantics

MONEY = "decimal(28,2)"
OUTCOME_DAYS = 30


def _player_days(actions: DataFrame, semantics: Semantics) -> DataFrame:
    """Per player and day: play amounts, highest seniority on play rows (NULL
    without play) and revenue over rows of any type with both amounts set."""
    play = is_play("type", semantics)

    def played(amount: str) -> Column:
        return F.sum(F.when(play, F.coalesce(F.col(amount), F.lit(0))).otherwise(F.lit(0)))

    return actions.groupBy(*KEY, "day").agg(
        played("magnvalconv").alias("wagered"),
        played("magnwinconv").alias("won"),
        F.max(F.when(play, F.lit(True))).alias("play"),
        F.max(F.when(play, F.col("playerseniority"))).alias("seniority"),
        F.sum(F.col("magnvalconv") - F.col("magnwinconv")).alias("ggr"),
    )


def _kpis(until: Column) -> dict[str, Column]:
    """Aggregates over player-days up to and including ``until``."""
    day = F.col("day")
    play_day = F.when(F.col("play") & (day <= until), day)

    def total(amount: str, last: int | None = None) -> Column:
        within = day <= until
        if last:
            within &= day > F.date_sub(until, last)
        return F.sum(F.when(within, F.col(amount)).otherwise(F.lit(0))).cast(MONEY)

    tenure = F.max(F.when(day <= until, F.col("seniority"))) + 1
    return {
        "wagConv_hist": total("wagered"),
        "winConv_hist": total("won"),
        "wagConv_d07": total("wagered", 7),
        "wagConv_d30": total("wagered", 30),
        "nday_hist": F.count(play_day),
        "maxdate": F.max(play_day),
        "retRatio_hist": F.try_divide(F.count(play_day).cast("double"), tenure.cast("double")),
    }


def month_end_profiles(
    actions: DataFrame, cutoffs: Sequence[str | dt.date], semantics: Semantics = DEFAULT
) -> DataFrame:
    """One row per cutoff and player who had played by then: KPIs up to the
    cutoff beside what followed in the next 30 days (no play, and revenue)."""

    def profile(cutoff: Column) -> Column:
        following = (F.col("day") > cutoff) & (F.col("day") <= F.date_add(cutoff, OUTCOME_DAYS))
        outcomes = {
            "churned_next30": F.when(F.count(F.when(following, F.col("play"))) == 0, 1).otherwise(0),
            "ggr_next30": F.sum(F.when(following, F.col("ggr"))).cast(MONEY),
        }
        columns = {"cutoff": cutoff, **_kpis(cutoff), **outcomes}
        return F.struct(*[c.alias(name) for name, c in columns.items()])

    profiles = F.array(*[profile(to_date_lit(c)) for c in cutoffs]).alias("profiles")
    rows = _player_days(actions, semantics).groupBy(*KEY).agg(profiles).select(*KEY, F.inline("profiles"))
    return rows.where(F.col("nday_hist") > 0).select("cutoff", *[c for c in rows.columns if c != "cutoff"])


def profile_as_of(actions: DataFrame, as_of: str | dt.date, semantics: Semantics = DEFAULT) -> DataFrame:
    """One row per player with any action up to ``as_of``, with the mean number
    of days between play days (NULL for fewer than two)."""
    return profile_of_days(_player_days(actions.where(F.col("day") <= to_date_lit(as_of)), semantics), as_of)


def profile_of_days(days: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The same from player-days up to ``as_of``."""
    until = to_date_lit(as_of)
    kpis = days.groupBy(*KEY).agg(
        *[c.alias(name) for name, c in _kpis(until).items()], F.min(F.when(F.col("play"), F.col("day"))).alias("_first")
    )
    # The gaps between consecutive play days add up to the time from first to last.
    gap = F.when(F.col("nday_hist") > 1, F.datediff("maxdate", "_first") / (F.col("nday_hist") - 1))
    return kpis.withColumn("d2Play_hist", gap).select(*[c for c in kpis.columns if c not in ("maxdate", "_first")], "d2Play_hist", "maxdate")


def event_days(clean: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Player-days of clean events, without seniority: it depends on all days of
    a player, see :func:`with_seniority`."""
    rows = with_event_day(clean).select(
        *KEY, F.col(DAY_COL).alias("day"), "type", F.col("amount").alias("magnvalconv"), F.col("win").alias("magnwinconv"),
        F.lit(None).cast("int").alias("playerseniority"),
    )
    return _player_days(rows, semantics).drop("seniority")


def with_seniority(days: DataFrame) -> DataFrame:
    """Add the days since the player's first day to play days."""
    first = F.min("day").over(Window.partitionBy(*KEY))
    return days.withColumn("seniority", F.when(F.col("play"), F.datediff("day", first)))
