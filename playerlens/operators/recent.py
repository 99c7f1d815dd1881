"""Distinct values within a moving window of calendar days, without sets.

A value played on a day counts on that day and the following ones of the window.
Where such spans of one value overlap they are one, so only the first day of each
merged span and the day after its last change the count. Summing these changes
up over a player's days gives the distinct values of every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlens.operators.distinct import value_days
from playerlens.semantics import DEFAULT, KEY, Semantics


def distinct_in_last(actions: DataFrame, columns: dict[str, str], days: int = 30, semantics: Semantics = DEFAULT) -> DataFrame:
    """One row per player and day with any row: for each name in ``columns``, the
    distinct non-NULL values of its column on play rows of the last ``days``
    calendar days, that day included."""
    names = list(columns)
    seen = value_days(actions, list(columns.values()), {}, semantics)
    one = Window.partitionBy(*KEY, "d", "v").orderBy("day")
    apart = lambda a, b: F.coalesce(F.datediff(a, b) > days - 1, F.lit(True))
    first = apart("day", F.lag("day").over(one))
    last = apart(F.lead("day").over(one), F.col("day"))
    changes = seen.withColumns({"_first": first, "_last": last}).select(
        *KEY, "d",
        F.inline(F.array(
            F.struct("day", F.when(F.col("_first"), 1).alias("n")),
            F.struct(F.date_add("day", days).alias("day"), F.when(F.col("_last"), -1).alias("n")),
        )),
    )
    # A span that ends where the next one begins cancels out.
    changes = changes.where("n IS NOT NULL").groupBy(*KEY, "day").agg(
        *[F.sum(F.when(F.col("d") == i, F.col("n"))).alias(name) for i, name in enumerate(names)]
    )
    active = actions.select(*KEY, "day").distinct().withColumn("_active", F.lit(True))
    rows = changes.unionByName(active, allowMissingColumns=True).groupBy(*KEY, "day").agg(
        F.max("_active").alias("_active"), *[F.sum(n).alias(n) for n in names]
    )
    so_far = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = {n: F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("bigint") for n in names}
    return rows.withColumns(counts).where("_active").select(*KEY, "day", *names)
