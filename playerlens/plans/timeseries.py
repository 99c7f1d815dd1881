"""Player time series: one row per player and active day with the selected KPIs.

Plan shape: scan -> optional pre-filter -> player-day rollup (exchange 1,
partially aggregated) -> one exchange by player and one sort by (player, day)
shared by every window: running, trailing, whole-history and the cohort test.
A player has at most one row per day after the rollup, so each window
partition is bounded by the length of the calendar, however hot the player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.operators.cohorts import Cohort
from playerlens.operators.rollup import daily_components
from playerlens.operators.spread import spread
from playerlens.plans.catalog import (
    DIMENSION_ACTION,
    CustomKpi,
    NotAvailable,
    evaluate,
    output_type,
    select_kpis,
)
from playerlens.plans.evaluators import TimeSeriesEvaluator
from playerlens.semantics import KEY, Semantics, preset


def _as_column(f: "str | Column | None") -> "Column | None":
    if f is None or isinstance(f, Column):
        return f
    return F.expr(f)


def player_timeseries(
    actions: DataFrame,
    features: "list[str] | None" = None,
    exclude: "list[str] | tuple[str, ...]" = (),
    pre_filter: "str | Column | None" = None,
    post_filter: "str | Column | None" = None,
    cohort: "Cohort | None" = None,
    churn_cutoff=None,
    extra_kpis: "list[CustomKpi] | tuple[CustomKpi, ...]" = (),
    trailing: str = "rows",
    sort: bool = False,
    limit: "int | None" = None,
    semantics: "Semantics | str | None" = None,
) -> DataFrame:
    """One row per player and day with any action row, with running and
    trailing KPIs.

    * ``pre_filter``: applied to actions first; it changes history.
    * ``post_filter``: applied to the output rows after all windows, so earlier
      days still count; it may name KPI columns.
    * ``cohort``: activity cohort over the whole history of every type.
    * ``trailing``: ``"rows"`` (last N+1 active days) or ``"calendar"``.
    * ``sort``/``limit``: order by player and day; ``limit`` keeps the first n
      rows in that order (a positive n; ``None`` or ``<= 0`` keeps all).
    """
    sem = preset(semantics)
    sel = select_kpis(features, exclude, extra_kpis)
    ev = TimeSeriesEvaluator(sem, churn_cutoff, trailing)
    cols: dict[str, Column] = {}
    for name in sel.order:
        custom = next((c for c in sel.custom if c.name == name), None)
        if custom is not None:
            col = ev.custom(custom)
            t = output_type(custom.kind, "actions")
            cols[name] = col.cast(t) if t else col
            continue
        kpi = next(k for k in sel.builtins if k.name == name)
        try:
            got = evaluate(kpi, ev, "actions")
        except NotAvailable as exc:
            if sel.explicit:
                raise ValueError(f"KPI {name!r} cannot be computed in a time series: {exc!r}") from None
            continue
        cols.update(got)
    if not cols:
        raise ValueError("no KPI of the selection can be computed in a time series")

    rows = actions
    pre = _as_column(pre_filter)
    if pre is not None:
        rows = rows.where(pre)
    new_values = {f"_nd_{dim}": DIMENSION_ACTION[dim] for dim in ev.distinct_dims}
    rollup = daily_components(rows, list(ev.components.values()), sem, None, ev.custom_aggs, new_values)
    if new_values:
        rollup = spread(rollup, *KEY, source=actions)
    rollup = rollup.withColumn("dn", F.unix_date("day"))
    if cohort is not None and cohort.active:
        rollup = rollup.withColumn("_in_cohort", cohort.player_flag_window()).where(F.col("_in_cohort"))
    comp_names = list(ev.components) + [f"_nd_{d}" for d in ev.distinct_dims]
    windowed = rollup.select(
        *KEY, "day", *comp_names, *[e.alias(n) for n, e in ev.intermediates.items()]
    )
    out = windowed.select(*KEY, "day", *[c.alias(n) for n, c in cols.items()])
    post = _as_column(post_filter)
    if post is not None:
        out = out.where(post)
    if limit is not None and int(limit) > 0:
        out = out.orderBy(*KEY, "day").limit(int(limit))
    elif sort:
        out = out.orderBy(*KEY, "day")
    return out
