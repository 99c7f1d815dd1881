"""The three ways to evaluate a catalog formula.

Each evaluator turns the formula vocabulary into *intermediate* columns,
registered once by name, and returns references to them. The builders then
compute all intermediates in one ``agg`` (profile, snapshot) or one window
``select`` (time series), so a sum shared by ten ratios is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from playerlens.functions.columns import calendar_window, from_cents, is_mobile, is_play, to_date_lit
from playerlens.operators.rollup import Component
from playerlens.plans.catalog import (
    DIMENSION_ACTION,
    DIMENSION_SNAPSHOT,
    MEASURE_ACTION,
    MEASURE_SNAPSHOT,
    SNAPSHOT_RECENT,
    CustomKpi,
    Evaluator,
    MissingParameter,
    NotAvailable,
)
from playerlens.semantics import DEFAULT, KEY, Semantics

_COMBINERS = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg}


class _Registry(Evaluator):
    def __init__(self) -> None:
        self.intermediates: dict[str, Column] = {}

    def _reg(self, name: str, build) -> Column:
        """Register intermediate ``name`` (built by ``build()`` on first use)
        and return a reference to it."""
        if name not in self.intermediates:
            self.intermediates[name] = build()
        return F.col(name)


class _ActionsBase(_Registry):
    """Shared bookkeeping of the action evaluators: daily components and the
    dimensions whose true distinct counts must be joined in."""

    def __init__(self, semantics: Semantics, as_of=None, cutoff=None) -> None:
        super().__init__()
        self.semantics = semantics
        self.as_of = as_of
        self.cutoff = cutoff
        self.components: dict[str, Component] = {}
        self.distinct_dims: list[str] = []
        self.custom_aggs: dict[str, Column] = {}

    def _comp(self, kind: str, arg: str | None = None, cond: tuple[str, ...] = ()) -> str:
        c = Component(kind, arg, tuple(sorted(cond)))
        self.components.setdefault(c.name, c)
        return c.name

    def _need_as_of(self):
        if self.as_of is None:
            raise MissingParameter("as_of")
        return to_date_lit(self.as_of)

    def churn_cutoff(self) -> Column:
        if self.cutoff is None:
            raise MissingParameter("churn_cutoff")
        return to_date_lit(self.cutoff)

    def _distinct(self, dim: str) -> str:
        if dim not in self.distinct_dims:
            self.distinct_dims.append(dim)
        return f"_nd_{dim}"


class ProfileEvaluator(_ActionsBase):
    """Player-level values from the player-day rollup via ``groupBy``."""

    def S(self, m, *cond):
        c = self._comp("S", MEASURE_ACTION[m], cond)
        return self._reg(f"p_{c}", lambda: from_cents(F.sum(F.col(c))))

    def S_recent(self, m, n, *cond):
        last = self._need_as_of()
        c = self._comp("S", MEASURE_ACTION[m], cond)
        return self._reg(
            f"p_{c}__last{n}",
            lambda: from_cents(F.sum(F.when(calendar_window(n, last), F.col(c)).otherwise(F.lit(0)))),
        )

    def DAYS(self, *cond):
        c = self._comp("P", None, cond)
        return self._reg(f"p_{c}", lambda: F.sum(F.col(c)))

    def DAYS_recent(self, n):
        last = self._need_as_of()
        c = self._comp("P")
        return self._reg(f"p_{c}__last{n}", lambda: F.sum(F.when(calendar_window(n, last), F.col(c)).otherwise(F.lit(0))))

    def ROWS(self, dim, *cond):
        c = self._comp("R", DIMENSION_ACTION[dim], cond)
        return self._reg(f"p_{c}", lambda: F.sum(F.col(c)))

    def GSUM(self, dim, *cond):
        c = self._comp("G", DIMENSION_ACTION[dim], cond)
        return self._reg(f"p_{c}", lambda: F.sum(F.col(c)))

    def DISTINCT(self, dim):
        # Values first seen on each day, summed over the player's days.
        new = self._distinct(dim)
        return F.coalesce(self._reg(f"p_{new}", lambda: F.sum(F.col(new))), F.lit(0))

    def breadth_hist(self, dim):
        return self.DISTINCT(dim)

    def MEAN(self, col, *cond):
        # Daily means are averaged as decimals: the sum is then exact, so the
        # result does not depend on the order in which partitions meet.
        c = self._comp("M", col, cond)
        return self._reg(f"p_{c}", lambda: F.avg(F.col(c).cast("decimal(38,18)")).cast("double"))

    def seniority(self):
        c = self._comp("SEN")
        return self._reg(f"p_{c}", lambda: F.max(F.col(c)))

    def seniority_so_far(self):
        return self.seniority()

    def last_play(self):
        c = self._comp("P")
        return self._reg("p_last_play", lambda: F.max(F.when(F.col(c) == 1, F.col("day"))))

    def custom(self, kpi: CustomKpi):
        self.custom_aggs[kpi.name] = kpi.daily
        c = self._comp("X", kpi.name)
        return self._reg(f"p_{c}", lambda: _COMBINERS[kpi.profile](F.col(c)))


class TimeSeriesEvaluator(_ActionsBase):
    """Player-day values from windows over the rollup ordered by day.

    All windows share one partitioning (the player) and one order (the day
    number), so Spark evaluates them in a single sort. ``trailing`` chooses
    whether the last-N-days KPIs span N+1 active-day rows (``"rows"``) or
    N calendar days (``"calendar"``).
    """

    def __init__(self, semantics, cutoff=None, trailing: str = "rows", keys=KEY) -> None:
        super().__init__(semantics, None, cutoff)
        if trailing not in ("rows", "calendar"):
            raise ValueError("trailing must be 'rows' or 'calendar'")
        self.trailing = trailing
        base = Window.partitionBy(*keys).orderBy("dn")
        self.cum = base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        self.whole = base.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        self._base = base
        ggr_keys = tuple(semantics.ggr_keys)
        if ggr_keys == tuple(keys):
            self.ggr_base = base
        else:
            # Revenue windows over a coarser key; same-day rows are ordered by the
            # remaining key columns so the running total is deterministic.
            rest = [k for k in keys if k not in ggr_keys]
            self.ggr_base = Window.partitionBy(*ggr_keys).orderBy("dn", *rest)

    def _trail(self, n: int):
        if self.trailing == "rows":
            return self._base.rowsBetween(-n, Window.currentRow)
        lo = -1 if n == 1 else -(n - 1)
        return self._base.rangeBetween(lo, Window.currentRow)

    def S(self, m, *cond):
        c = self._comp("S", MEASURE_ACTION[m], cond)
        return self._reg(f"t_{c}__cum", lambda: from_cents(F.sum(F.col(c)).over(self.cum)))

    def S_recent(self, m, n, *cond):
        c = self._comp("S", MEASURE_ACTION[m], cond)
        if n == 0:
            return from_cents(F.col(c))
        return self._reg(f"t_{c}__tr{n}", lambda: from_cents(F.sum(F.col(c)).over(self._trail(n))))

    def DAYS(self, *cond):
        c = self._comp("P", None, cond)
        return self._reg(f"t_{c}__cum", lambda: F.sum(F.col(c)).over(self.cum))

    def DAYS_recent(self, n):
        c = self._comp("P")
        if n == 0:
            return F.col(c)
        return self._reg(f"t_{c}__tr{n}", lambda: F.sum(F.col(c)).over(self._trail(n)))

    def ROWS(self, dim, *cond):
        c = self._comp("R", DIMENSION_ACTION[dim], cond)
        return self._reg(f"t_{c}__cum", lambda: F.sum(F.col(c)).over(self.cum))

    def GSUM(self, dim, *cond):
        c = self._comp("G", DIMENSION_ACTION[dim], cond)
        return self._reg(f"t_{c}__cum", lambda: F.sum(F.col(c)).over(self.cum))

    def DISTINCT(self, dim):
        new = self._distinct(dim)
        return self._reg(f"t_{new}__cum", lambda: F.sum(F.coalesce(F.col(new), F.lit(0))).over(self.cum))

    def breadth_hist(self, dim):
        return self.GSUM(dim)

    def MEAN(self, col, *cond):
        c = self._comp("M", col, cond)
        return self._reg(f"t_{c}__cum", lambda: F.avg(F.col(c)).over(self.cum))

    def seniority(self):
        return F.col(self._comp("SEN"))

    def seniority_so_far(self):
        c = self._comp("SEN")
        return self._reg(f"t_{c}__cum", lambda: F.max(F.col(c)).over(self.cum))

    def last_play(self):
        c = self._comp("P")
        return self._reg("t_last_play", lambda: F.max(F.when(F.col(c) == 1, F.col("day"))).over(self.whole))

    def ggr_to_today(self):
        c = self._comp("GGR")
        w = self.ggr_base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return self._reg(f"t_{c}__cum", lambda: F.sum(F.col(c)).over(w))

    def ggr_after_today(self):
        # Whole-history total minus the running total: one pass, exact for
        # decimals, and NULL when no later day has a value.
        c = self._comp("GGR")
        cum = self.ggr_base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = self.ggr_base.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        later_n = self._reg(f"t_{c}__n_whole", lambda: F.count(F.col(c)).over(whole)) - self._reg(
            f"t_{c}__n_cum", lambda: F.count(F.col(c)).over(cum)
        )
        total = self._reg(f"t_{c}__whole", lambda: F.sum(F.col(c)).over(whole))
        so_far = self.ggr_to_today()
        return F.when(later_n > 0, F.coalesce(total, F.lit(0)) - F.coalesce(so_far, F.lit(0)))

    def custom(self, kpi: CustomKpi):
        self.custom_aggs[kpi.name] = kpi.daily
        c = self._comp("X", kpi.name)
        return self._reg(f"t_{c}__cum", lambda: _COMBINERS[kpi.profile](F.col(c)).over(self.cum))


class SnapshotEvaluator(_Registry):
    """Player-level values straight from the pre-aggregated snapshot rows."""

    def __init__(self, semantics: Semantics = DEFAULT) -> None:
        super().__init__()
        self.semantics = semantics
        self._tests: dict[str, Column] = {}
        self.distinct_cols: dict[str, str] = {}

    def _test(self, cond) -> Column:
        for atom in cond:
            if atom != "mob":
                raise NotAvailable(atom)
        if "play" not in self._tests:
            self._tests["play"] = is_play("type", self.semantics)
        t = self._tests["play"]
        if cond:
            if "mob" not in self._tests:
                self._tests["mob"] = t & is_mobile("channel", self.semantics)
            t = self._tests["mob"]
        return t

    def _sum(self, col: str, cond) -> Column:
        name = f"s_{col}" + ("__" + "_".join(sorted(cond)) if cond else "")
        test = self._test(cond)
        return self._reg(name, lambda: F.sum(F.when(test, F.coalesce(F.col(col), F.lit(0))).otherwise(F.lit(0))))

    def S(self, m, *cond):
        return self._sum(MEASURE_SNAPSHOT[m], cond)

    def S_recent(self, m, n, *cond):
        col = SNAPSHOT_RECENT.get((m, n))
        if col is None:
            raise NotAvailable(f"no snapshot column for {m} over {n} days")
        return self._sum(col, cond)

    def DISTINCT(self, dim):
        # Counted by ``operators.distinct.distinct_per_player`` over play rows
        # and joined to the per-player sums.
        col = DIMENSION_SNAPSHOT[dim]
        name = f"s_distinct_{col}"
        self.distinct_cols.setdefault(name, col)
        return F.coalesce(F.col(name), F.lit(0))

    def breadth_hist(self, dim):
        return self.DISTINCT(dim)
