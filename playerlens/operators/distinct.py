"""Exact distinct counts of games and products without collecting sets.

All distinct counts start from one table, built in one pass over the play
rows: the *value-days*, one row per (player, day, dimension, value) with a
non-NULL value, carrying per-condition flags. The dimensions are stacked with
``explode`` so a single scan serves games and products alike. The rows are dealt
out by player and day before that, so a hot player is spread over its days and no
task sees a whole player's rows.
From the value-days:

* per player and day, the values seen under each condition (``daily``);
* per (player, value), the first day, and per player and day the number of
  values first seen that day (``new_per_day``). The running sum of the latter
  is the distinct count so far; its total is the lifetime distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.columns import is_play
from playerlens.operators.spread import spread
from playerlens.semantics import DEFAULT, KEY, Semantics

KEPT = "_kept"


def value_days(
    actions: DataFrame,
    dims: "list[str] | tuple[str, ...]",
    flags: "dict[str, tuple[str, Column | None]]",
    semantics: Semantics = DEFAULT,
    row_filter: Column | None = None,
) -> DataFrame:
    """(player, day, ``d``, ``v``, flags..., ``_kept``) for every non-NULL value
    of the ``dims`` columns on a play row; ``d`` is the column's position in
    ``dims`` and ``v`` the value as a string.

    ``flags`` maps a name to (dimension column, condition): the flag is 1 when
    a row of that dimension and value meets the condition and the row filter.
    ``_kept`` is 1 when a row of the value passes the row filter.
    """
    stacked = F.explode(
        F.array(*[F.struct(F.lit(i).alias("d"), F.col(c).cast("string").alias("v")) for i, c in enumerate(dims)])
    )

    def flag(test: Column | None) -> Column:
        if row_filter is not None:
            test = row_filter if test is None else (test & row_filter)
        return F.lit(1) if test is None else F.when(test, F.lit(1)).otherwise(F.lit(0))

    rows = actions.where(is_play("type", semantics)).select(
        *KEY,
        "day",
        *dims,
        *[flag(test).alias(n) for n, (_, test) in flags.items()],
        flag(None).alias(KEPT),
    )
    rows = spread(rows, *KEY, "day").select(*KEY, "day", stacked.alias("_dv"), *flags, KEPT)
    rows = rows.select(*KEY, "day", "_dv.d", "_dv.v", *flags, KEPT).where(F.col("v").isNotNull())
    return rows.groupBy(*KEY, "day", "d", "v").agg(
        *[F.max(n).alias(n) for n in flags], F.max(KEPT).alias(KEPT)
    )


def daily(vd: DataFrame, dims, flags: "dict[str, tuple[str, Column | None]]") -> DataFrame:
    """Per (player, day): for each flag, the values of its dimension seen on the
    day under its condition."""
    pos = {c: i for i, c in enumerate(dims)}
    return vd.groupBy(*KEY, "day").agg(
        *[
            F.sum(F.when(F.col("d") == pos[dim], F.col(n)).otherwise(F.lit(0))).cast("int").alias(n)
            for n, (dim, _) in flags.items()
        ]
    )


def new_per_day(vd: DataFrame, dims, names: "dict[str, str]", source: "DataFrame | None" = None) -> DataFrame:
    """Per (player, day): for each output name -> dimension column, the values
    first seen that day on rows passing the row filter. ``source`` is the table
    that ``vd`` comes from."""
    pos = {c: i for i, c in enumerate(dims)}
    kept = spread(vd.where(F.col(KEPT) == 1).select(*KEY, "day", "d", "v"), *KEY, "d", "v", source=source)
    first = kept.groupBy(*KEY, "d", "v").agg(F.min("day").alias("day"))
    return spread(first, *KEY, "day", source=source).groupBy(*KEY, "day").agg(
        *[F.count(F.when(F.col("d") == pos[dim], F.lit(1))).alias(n) for n, dim in names.items()]
    )


def distinct_per_player(rows: DataFrame, cols: "dict[str, str]") -> DataFrame:
    """Per player: for each output name -> column, the distinct non-NULL values
    of the column over ``rows``; one pass, columns stacked with ``explode``,
    then (player, column, value) de-duplicated before counting per player."""
    dims = list(cols.values())
    stacked = F.explode(
        F.array(*[F.struct(F.lit(i).alias("d"), F.col(c).cast("string").alias("v")) for i, c in enumerate(dims)])
    )
    pairs = (
        rows.select(*KEY, stacked.alias("_dv"))
        .select(*KEY, "_dv.d", "_dv.v")
        .where(F.col("v").isNotNull())
        .distinct()
    )
    return pairs.groupBy(*KEY).agg(
        *[F.count(F.when(F.col("d") == i, F.lit(1))).cast("int").alias(n) for i, n in enumerate(cols)]
    )
