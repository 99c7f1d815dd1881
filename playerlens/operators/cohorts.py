"""Activity cohorts: which players a result keeps, by the days they were active.

* ``last_day``: the player's latest day over rows of every type is in range.
* ``any_day``: the player has at least one row of any type in range; the
  whole history is kept, before and after the range.
* ``inverse=True`` keeps the complement.

Bounds are inclusive and ``None`` leaves a side open; with both sides open the
cohort keeps everyone. Both tests read the player-day rollup, which has a row
for every day with any action, so no second scan of the actions is needed.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from playerlens.functions.columns import to_date_lit
from playerlens.semantics import KEY


@dataclass(frozen=True)
class Cohort:
    start: "str | _dt.date | None" = None
    end: "str | _dt.date | None" = None
    mode: str = "last_day"
    inverse: bool = False

    def __post_init__(self):
        if self.mode not in ("last_day", "any_day"):
            raise ValueError("cohort mode must be 'last_day' or 'any_day'")

    @property
    def active(self) -> bool:
        return self.start is not None or self.end is not None

    def in_range(self, day: Column) -> Column:
        test = F.lit(True)
        if self.start is not None:
            test = test & (day >= to_date_lit(self.start))
        if self.end is not None:
            test = test & (day <= to_date_lit(self.end))
        return test

    def player_flag_agg(self) -> Column:
        """Aggregate over one player's rollup rows: 1 when the player belongs."""
        day = F.col("day")
        if self.mode == "last_day":
            inside = self.in_range(F.max(day))
        else:
            inside = F.max(F.when(self.in_range(day), F.lit(1)).otherwise(F.lit(0))) == 1
        return ~inside if self.inverse else inside

    def player_flag_window(self, keys=KEY, order: str = "dn") -> Column:
        """The same test as a whole-history window, so it shares the sort of
        the time-series windows (same partitioning and order)."""
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        day = F.col("day")
        if self.mode == "last_day":
            inside = self.in_range(F.max(day).over(w))
        else:
            inside = F.max(F.when(self.in_range(day), F.lit(1)).otherwise(F.lit(0))).over(w) == 1
        return ~inside if self.inverse else inside
