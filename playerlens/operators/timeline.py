"""Running values over each player's events, without a task per player.

A player may have a large share of all events, so no window spans a player's
rows. Each row belongs to a part of the timeline, such as an hour. Windows run
within a part; what earlier parts hand on is found from one row per part.

``order`` names columns that put a player's rows in order, the time first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.semantics import KEY

PART = "_part"


def in_parts(rows: DataFrame, time: str) -> DataFrame:
    """Cut the timeline by hour."""
    return rows.withColumn(PART, F.date_trunc("hour", time))


def running_sums(rows: DataFrame, order: Sequence[str], values: Sequence[str], keys: Sequence[str] = KEY) -> DataFrame:
    """Replace each of ``values`` by its sum over the row and all earlier ones
    of the player, NULL counting as 0. ``rows`` come from :func:`in_parts`, or
    have other ``keys`` and a column :data:`PART` that cuts up their order."""
    here = Window.partitionBy(*keys, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    parts = rows.groupBy(*keys, PART).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    parts = parts.select(*keys, PART, *[F.coalesce(F.sum(f"_{v}").over(before), zero).alias(f"_{v}") for v in values])
    sums = {v: F.coalesce(F.sum(v).over(here), zero) + F.col(f"_{v}") for v in values}
    return rows.join(parts, [*keys, PART]).withColumns(sums).drop(*[f"_{v}" for v in values])


def carried(rows: DataFrame, order: Sequence[str], value: Column, name: str, backwards: bool = False) -> DataFrame:
    """Add ``name``: the latest ``value`` that isn't NULL at the row or before it
    (``backwards``: the earliest at the row or after it), an as-of join of the
    rows that have a value with all others."""
    turned = [F.desc(c) if backwards else F.asc(c) for c in (PART, *order)]
    here = Window.partitionBy(*KEY, PART).orderBy(*turned[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*KEY).orderBy(turned[0]).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_value", value)
    pick = F.min_by if backwards else F.max_by
    parts = rows.groupBy(*KEY, PART).agg(pick("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_last"))
    parts = parts.select(*KEY, PART, F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    found = F.coalesce(F.last("_value", ignorenulls=True).over(here), F.col("_carried"))
    return rows.join(parts, [*KEY, PART]).withColumn(name, found).drop("_value", "_carried")
