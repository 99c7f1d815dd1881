"""Reports on how figures change: revenue restated by a later delivery, and KPIs
whose distribution drifts from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.columns import is_play
from playerlens.operators.events import DAY_COL, latest_per_event, with_event_day
from playerlens.operators.timeline import PART, running_sums
from playerlens.semantics import DEFAULT, Semantics

MONEY = "decimal(28,2)"
#: Parts that the order of a KPI's values is cut into.
PARTS = 256


def revenue_restatement(before: DataFrame, later: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Revenue of each brand and day before and after a delivery, explained by
    the play events that came in, dropped out or were revised. An event that
    moves to another day or brand drops out of one and comes into the other.

    ``before`` and ``later`` are valid events, in any number of versions. The
    latest version of an event before and after is found once each; both then
    meet in one aggregate per event, brand and day, not in a join."""
    first = latest_per_event(before)
    now = latest_per_event(first.unionByName(later.select(*first.columns)))

    def play(events: DataFrame, version: str) -> DataFrame:
        return with_event_day(events).where(is_play("type", semantics)).select(
            "clientid", F.col(DAY_COL).alias("day"), "event_id", F.struct("amount", "win").alias(version)
        )

    both = play(first, "old").unionByName(play(now, "new"), allowMissingColumns=True)
    # At most one row of each version.
    events = both.groupBy("clientid", "day", "event_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))

    def ggr(version: str) -> Column:
        amount = lambda c: F.coalesce(F.col(f"{version}.{c}"), F.lit(0))
        return amount("amount") - amount("win")

    came, went = F.col("old").isNull(), F.col("new").isNull()
    revised = ~came & ~went & ~F.col("old").eqNullSafe(F.col("new"))

    def total(value: Column, when: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0)).cast(MONEY)

    return events.groupBy("clientid", "day").agg(
        total(ggr("old")).alias("ggr_first"), total(ggr("new")).alias("ggr_now"),
        F.count_if(came).alias("n_in"), total(ggr("new"), came).alias("ggr_in"),
        F.count_if(went).alias("n_out"), total(ggr("old"), went).alias("ggr_out"),
        F.count_if(revised).alias("n_revised"), total(ggr("new") - ggr("old"), revised).alias("ggr_revised"),
    )


def kpi_drift(profiles: DataFrame, kpis: tuple[str, ...], cutoffs: tuple[str, ...]) -> DataFrame:
    """Compare the distribution of each KPI at every cutoff with the one before.

    ``profiles`` has one row per cutoff and player. ``drift`` is the greatest
    difference between the shares of players at or below any value. Players are
    first counted per distinct value; the shares are then running counts."""
    number = F.array_position(F.array(*[F.lit(c).cast("date") for c in cutoffs]), F.col("cutoff")).cast("int")
    each = F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("decimal(38,18)").alias("exact"), F.col(k).cast("double").alias("v")) for k in kpis]))
    counts = profiles.select(number.alias("at"), each).groupBy("kpi", "at", "v").agg(F.count(F.lit(1)).alias("n"), F.sum("exact").alias("total"))
    # Every pair of neighbouring cutoffs sees the counts of both.
    pairs = counts.select(
        "kpi", "v", "n", "total", F.inline(F.array(F.struct(F.col("at").alias("pair"), F.lit(True).alias("now")), F.struct((F.col("at") + 1).alias("pair"), F.lit(False).alias("now"))))
    ).where(F.col("pair").between(2, len(cutoffs)))
    side = lambda value, now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col(value))), F.lit(0))
    values = pairs.groupBy("kpi", "pair", "v").agg(
        *[side(c, now).alias(f"{c}_{name}") for c in ("n", "total") for name, now in (("before", False), ("now", True))]
    )
    some = F.col("v").isNotNull()
    group = ["kpi", "pair"]
    found = values.groupBy(*group).agg(
        *[F.coalesce(F.sum(F.when(some, F.col(f"n_{n}"))), F.lit(0)).alias(f"n_{n}") for n in ("before", "now")],
        *[F.coalesce(F.sum(F.when(~some, F.col(f"n_{n}"))), F.lit(0)).alias(f"nulls_{n}") for n in ("before", "now")],
        *[F.sum(F.when(some, F.col(f"total_{n}"))).alias(f"total_{n}") for n in ("before", "now")],
    )
    # Nearly every player may have a value of its own: their order is cut up.
    cuts = values.where(some).groupBy("kpi").agg(F.percentile_approx("v", [i / PARTS for i in range(1, PARTS)], 10 * PARTS).alias("_cuts"))
    ordered = values.where(some).join(cuts, "kpi").select(
        *group, "v", F.size(F.filter("_cuts", lambda c: c <= F.col("v"))).alias(PART), F.col("n_before").alias("upto_before"), F.col("n_now").alias("upto_now")
    )
    ordered = running_sums(ordered, ["v"], ["upto_before", "upto_now"], group).join(found.select(*group, "n_before", "n_now"), group)
    share = lambda n: F.try_divide(F.col(f"upto_{n}").cast("double"), F.col(f"n_{n}").cast("double"))
    found = found.join(ordered.groupBy(*group).agg(F.max(F.abs(share("now") - share("before"))).alias("drift")), group, "left")
    wanted = profiles.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, kpis))).alias("kpi")).select(
        "kpi", F.posexplode(F.array(*[F.lit(c).cast("date") for c in cutoffs])).alias("place", "cutoff")
    ).where("place > 0").withColumn("pair", F.col("place") + 1)
    mean = lambda n: F.try_divide(F.col(f"total_{n}").cast("double"), F.col(f"n_{n}").cast("double")).alias(f"mean_{n}")
    return wanted.join(found, ["kpi", "pair"], "left").select(
        "kpi", "cutoff", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_before", "n_now", "nulls_before", "nulls_now")],
        mean("before"), mean("now"), "drift",
    )
