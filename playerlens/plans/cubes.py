"""Brand reports over several dimensions or periods at once: a revenue cube with
every subtotal, and active players of any range of days from daily summaries."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.columns import is_play, to_date_lit
from playerlens.operators.spread import spread
from playerlens.semantics import DEFAULT, KEY, Semantics

MONEY = "decimal(28,2)"
#: log2 of the registers of a summary: 1.6 % standard error, 4 KB at most.
SKETCH_SIZE = 12


def revenue_cube(actions: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Revenue and exact active players by brand, product, channel and week, for
    each subset of these dimensions; ``all_...`` says which are left out.

    Actions are first summed per player and finest combination. These rows are
    dealt out by player, so that a player meets all of its rows of a subtotal in
    one task and is counted there without another shuffle of players. Each becomes
    one row per subset, so a task gets few of them and needn't spill."""
    dims = {
        "clientid": F.col("clientid"), "product": F.col("objprod"), "channel": F.col("wherechannel"),
        "week": F.trunc("day", "week"),
    }
    flags = [f"all_{n}" for n in ("clients", "products", "channels", "weeks")]
    player = F.struct(*KEY)
    amounts = [F.sum(F.coalesce(c, F.lit(0))).cast(MONEY).alias(n) for c, n in ((F.col("magnvalconv"), "wagered"), (F.col("magnwinconv"), "won"))]
    play = actions.where(is_play("type", semantics)).select(
        player.alias("player"), *[c.alias(n) for n, c in dims.items()], "magnvalconv", "magnwinconv"
    )
    finest = spread(play, "player", *dims).groupBy("player", *dims).agg(*amounts)

    def subset(left_out: tuple[bool, ...]) -> Column:
        kept = [F.when(F.lit(not out), F.col(n)).alias(n) for n, out in zip(dims, left_out)]
        return F.struct(*kept, *[F.lit(out).alias(f) for f, out in zip(flags, left_out)])

    subsets = F.inline(F.array(*[subset(s) for s in product((False, True), repeat=len(dims))]))
    rows = spread(finest, "player", weight=len(dims)).select("player", "wagered", "won", subsets)
    per_player = rows.groupBy("player", *dims, *flags).agg(F.sum("wagered").alias("wagered"), F.sum("won").alias("won"))
    totals = per_player.groupBy(*dims, *flags).agg(
        F.count(F.lit(1)).alias("active_players"), F.sum("wagered").cast(MONEY).alias("wagered"), F.sum("won").cast(MONEY).alias("won")
    )
    return totals.withColumn("ggr", (F.col("wagered") - F.col("won")).cast(MONEY))


def daily_player_summaries(actions: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Per brand and day with play, a sketch of the players (``players``).
    Sketches of several days can be merged, which counts each player once."""
    play = actions.where(is_play("type", semantics))
    return play.groupBy("clientid", "day").agg(F.hll_sketch_agg(F.xxhash64(*KEY), F.lit(SKETCH_SIZE)).alias("players"))


def players_between(summaries: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """About how many players each brand had from ``first`` to ``last``, both
    included, from the summaries alone. Brands without play are left out."""
    days = summaries.where(F.col("day").between(to_date_lit(first), to_date_lit(last)))
    return days.groupBy("clientid").agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"))


def active_players(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """About how many players each brand had in the periods that end on each
    day, from its first day with play to the last day of any brand."""
    last = summaries.agg(F.max("day").alias("_last"))
    days = summaries.groupBy("clientid").agg(F.min("day").alias("_first")).join(F.broadcast(last)).select(
        "clientid", F.explode(F.sequence("_first", "_last")).alias("day")
    )
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("_ahead")
    counted = (
        summaries.select("clientid", F.col("day").alias("_day"), "players", ahead)
        .groupBy("clientid", F.date_add("_day", F.col("_ahead")).alias("day"))
        .agg(*[F.hll_union_agg(F.when(F.col("_ahead") < n, F.col("players"))).alias(f"players_{n}d") for n in periods])
    )
    estimates = [F.coalesce(F.hll_sketch_estimate(f"players_{n}d"), F.lit(0)).cast("bigint").alias(f"players_{n}d") for n in periods]
    return days.join(counted, ["clientid", "day"], "left").select("clientid", "day", *estimates)
