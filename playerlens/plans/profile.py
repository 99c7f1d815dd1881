"""Player profile: one row per player with the selected KPIs.

Plan shape (actions only): scan -> optional pre-filter -> player-day rollup
(exchange 1, partially aggregated) -> ``groupBy(player)`` (exchange 2, over the
small rollup) -> cohort test as a HAVING-style filter -> KPI expressions.
Distinct game/product counts come with the rollup as values first seen per
day (one extra pass over the play rows, shared by all dimensions), summed
per player.

With a snapshot, KPIs the snapshot can answer are taken from it (one
``groupBy`` over the snapshot) and joined on the player key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.columns import is_play
from playerlens.operators.cohorts import Cohort
from playerlens.operators.distinct import distinct_per_player
from playerlens.operators.rollup import Component, daily_components
from playerlens.plans.catalog import (
    DIMENSION_ACTION,
    CustomKpi,
    Kpi,
    NotAvailable,
    evaluate,
    output_type,
    select_kpis,
)
from playerlens.plans.evaluators import ProfileEvaluator, SnapshotEvaluator
from playerlens.semantics import KEY, Semantics, preset

# Columns of the second snapshot that are offered as lifetime totals.
OTHER_SNAPSHOT_TOTALS = ("deposithistconv", "withdrawhistconv", "bonushistconv")


def _as_column(f: "str | Column | None") -> "Column | None":
    if f is None or isinstance(f, Column):
        return f
    return F.expr(f)


def _try(kpi: Kpi, ev, source: str):
    try:
        return evaluate(kpi, ev, source)
    except NotAvailable:
        return None


def player_profile(
    actions: "DataFrame | None" = None,
    snapshot: "DataFrame | None" = None,
    other_snapshot: "DataFrame | None" = None,
    features: "list[str] | None" = None,
    exclude: "list[str] | tuple[str, ...]" = (),
    pre_filter: "str | Column | None" = None,
    row_filter: "str | Column | None" = None,
    snapshot_filter: "str | Column | None" = None,
    cohort: "Cohort | None" = None,
    as_of=None,
    churn_cutoff=None,
    extra_kpis: "list[CustomKpi] | tuple[CustomKpi, ...]" = (),
    other_totals: "list[str] | tuple[str, ...] | None" = None,
    how: str = "inner",
    semantics: "Semantics | str | None" = None,
) -> DataFrame:
    """One row per player with the requested KPIs.

    * ``features``/``exclude``: KPI names; empty ``features`` means the whole
      catalog (skipping KPIs whose parameters are missing). Output columns
      follow request order, else catalog order.
    * ``pre_filter``: applied to actions before anything else; it changes
      history and the cohort.
    * ``row_filter``: applied after the cohort test, before aggregation;
      players with no row left are dropped.
    * ``snapshot_filter``: applied to snapshot rows before aggregation.
    * ``cohort``: activity cohort decided on all action rows of every type.
    * ``as_of``: last day of the calendar trailing horizons (from actions).
    * ``churn_cutoff``: the day churn is measured against.
    * ``other_totals``: lifetime totals to take from the second snapshot.
    * ``how``: join between the snapshot and action blocks (inner by default,
      which keeps players present in every block used).
    """
    sem = preset(semantics)
    sel = select_kpis(features, exclude, extra_kpis)
    if actions is None and snapshot is None and other_snapshot is None:
        raise ValueError("give actions, a snapshot or both")

    snap_ev = SnapshotEvaluator(sem)
    act_ev = ProfileEvaluator(sem, as_of, churn_cutoff)
    snap_cols: dict[str, Column] = {}
    act_cols: dict[str, Column] = {}
    order: list[str] = []

    for name in sel.order:
        custom = next((c for c in sel.custom if c.name == name), None)
        if custom is not None:
            if actions is None:
                raise ValueError(f"custom KPI {name!r} needs actions")
            col = act_ev.custom(custom)
            t = output_type(custom.kind, "actions")
            act_cols[name] = col.cast(t) if t else col
            order.append(name)
            continue
        kpi = next(k for k in sel.builtins if k.name == name)
        got = None
        if snapshot is not None:
            got = _try(kpi, snap_ev, "snapshot")
            if got is not None:
                snap_cols.update(got)
        if got is None and actions is not None:
            try:
                got = evaluate(kpi, act_ev, "actions")
            except NotAvailable as exc:
                if sel.explicit:
                    raise ValueError(f"KPI {name!r} cannot be computed in a profile: {exc!r}") from None
                got = None
            if got is not None:
                act_cols.update(got)
        if got is None:
            if sel.explicit:
                raise ValueError(f"KPI {name!r} is not available from the given inputs")
            continue
        order.extend(n for n, _ in got)

    blocks: list[DataFrame] = []
    if snap_cols:
        blocks.append(_snapshot_block(snapshot, snap_ev, snap_cols, snapshot_filter, sem))
    if act_cols:
        blocks.append(_actions_block(actions, act_ev, act_cols, pre_filter, row_filter, cohort, sem))
    if other_totals:
        if other_snapshot is None:
            raise ValueError("other_totals needs the second snapshot")
        blocks.append(other_snapshot_block(other_snapshot, other_totals))
        order.extend(other_totals)
    if not blocks:
        raise ValueError("no KPI of the selection can be computed from the given inputs")
    out = blocks[0]
    for b in blocks[1:]:
        out = out.join(b, list(KEY), how)
    if cohort is not None and cohort.active and (not act_cols or how != "inner"):
        # No actions block decides the cohort here, or the join brings others back.
        if actions is None:
            raise ValueError("a cohort needs actions")
        members = _actions_block(actions, ProfileEvaluator(sem, as_of, churn_cutoff), {}, pre_filter, row_filter, cohort, sem)
        out = out.join(members, list(KEY), "left_semi")
    return out.select(*KEY, *order)


def _snapshot_block(snapshot, ev: SnapshotEvaluator, cols, snapshot_filter, sem: Semantics) -> DataFrame:
    rows = snapshot
    if sem.snapshot_requires_wager:
        rows = rows.where(F.col("waghistconv") > 0)
    flt = _as_column(snapshot_filter)
    if flt is not None:
        rows = rows.where(flt)
    aggs = [e.alias(n) for n, e in ev.intermediates.items()] or [F.count(F.lit(1)).alias("_rows")]
    agg = rows.groupBy(*KEY).agg(*aggs)
    if ev.distinct_cols:
        counts = distinct_per_player(rows.where(is_play("type", sem)), ev.distinct_cols)
        on = [agg[k] == counts[k] for k in KEY]
        agg = agg.join(counts, on, "left").select(agg["*"], *[counts[n] for n in ev.distinct_cols])
    return agg.select(*KEY, *[c.alias(n) for n, c in cols.items()])


def _actions_block(actions, ev: ProfileEvaluator, cols, pre_filter, row_filter, cohort, sem) -> DataFrame:
    rows = actions
    pre = _as_column(pre_filter)
    if pre is not None:
        rows = rows.where(pre)
    rf = _as_column(row_filter)
    comps = list(ev.components.values())
    if rf is not None:
        comps.append(Component("KEPT"))
    new_values = {f"_nd_{dim}": DIMENSION_ACTION[dim] for dim in ev.distinct_dims}
    rollup = daily_components(rows, comps, sem, rf, ev.custom_aggs, new_values)
    aggs = [e.alias(n) for n, e in ev.intermediates.items()]
    if cohort is not None and cohort.active:
        aggs.append(cohort.player_flag_agg().alias("_in_cohort"))
    if rf is not None:
        aggs.append(F.max("KEPT").alias("_kept"))
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_days")]
    block = rollup.groupBy(*KEY).agg(*aggs)
    if cohort is not None and cohort.active:
        block = block.where(F.col("_in_cohort"))
    if rf is not None:
        block = block.where(F.col("_kept") == 1)
    return block.select(*KEY, *[c.alias(n) for n, c in cols.items()])


def other_snapshot_block(other_snapshot: DataFrame, totals) -> DataFrame:
    """Lifetime totals from the second snapshot, NULL read as 0, summed over a
    player's rows (repeated rows count each time)."""
    bad = [t for t in totals if t not in OTHER_SNAPSHOT_TOTALS]
    if bad:
        raise ValueError(f"unknown second-snapshot totals: {bad}")
    return other_snapshot.groupBy(*KEY).agg(
        *[F.sum(F.coalesce(F.col(t), F.lit(0))).cast("decimal(38,2)").alias(t) for t in totals]
    )
