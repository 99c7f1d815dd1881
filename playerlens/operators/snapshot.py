"""Build the pre-aggregated player snapshot from the action facts.

One row per (player, type, channel, product, game) as stored (NULL is its own
group; case and spaces kept), with lifetime and trailing totals as of a day
L over rows of every type, NULL amounts read as 0. Rows after L are ignored.
Horizons: d0 is L, d1 is L-1..L, d7 and d30 are the last 7 and 30 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.functions.columns import calendar_window, to_date_lit
from playerlens.operators.spread import spread
from playerlens.semantics import KEY

SNAPSHOT_GROUP = ("type", "channel", "prod", "gameid")
_HORIZONS = (("d0", 0), ("d1", 1), ("d7", 7), ("d30", 30))


def build_snapshot(actions: DataFrame, as_of) -> DataFrame:
    last = to_date_lit(as_of)
    rows = actions.where(F.col("day") <= last).select(
        *KEY,
        "day",
        "type",
        F.col("wherechannel").alias("channel"),
        F.col("objprod").alias("prod"),
        F.col("objgameid").alias("gameid"),
        F.col("magnvalconv").alias("_wag"),
        F.col("magnwinconv").alias("_win"),
    )

    def total(col: str, cond=None):
        # A sum passes over NULLs, which is cheaper than adding zeros.
        v = F.col(col) if cond is None else F.when(cond, F.col(col))
        return F.coalesce(F.sum(v), F.lit(0)).cast("decimal(28,2)")

    aggs = [total("_wag").alias("waghistconv"), total("_win").alias("winhistconv")]
    aggs += [total("_wag", calendar_window(n, last)).alias(f"wag{h}conv") for h, n in _HORIZONS]
    aggs += [total("_win", calendar_window(n, last)).alias(f"win{h}conv") for h, n in _HORIZONS]
    # Most groups have a single row, so gathering them before the shuffle gains nothing.
    return spread(rows, *KEY, *SNAPSHOT_GROUP).groupBy(*KEY, *SNAPSHOT_GROUP).agg(*aggs)
