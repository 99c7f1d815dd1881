"""Player-day rollup: the one shuffle every action KPI starts from.

Raw action rows are grouped by (player, day). Spark aggregates partially on
the map side before the exchange, so a hot player (a house account that plays
every day) arrives at the reducers as at most one partial row per map task
and day, and leaves the rollup as one row per day. Every later step (profile
``groupBy``, time-series windows, cohort tests) works on this bounded table.

A *component* is one daily aggregate, named after what it computes, e.g.
``S__magnvalconv__fd7_mob`` is the day's mobile wager in the first seven days.
KPIs name the components they need; the rollup computes each one once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.columns import first_days, gap_horizon, is_mobile, is_play, to_cents
from playerlens.operators.cohorts import Cohort
from playerlens.operators.distinct import daily, new_per_day, value_days
from playerlens.operators.spread import spread
from playerlens.semantics import DEFAULT, KEY, Semantics

# Component kinds:
#   S   money sum over play rows meeting the condition, NULL read as 0, in
#       whole cents (a long; ``functions.columns.from_cents`` turns it back)
#   P   1 when the day has a row meeting the condition (play test per semantics)
#   R   count of play rows meeting the condition with a non-NULL dimension
#   G   distinct non-NULL dimension values on the day's play rows (computed
#       from the value-days table and joined in on (player, day))
#   M   mean of a column over rows meeting the condition (no play test)
#   SEN highest seniority on the day's rows (play test per semantics)
#   GGR wagered minus won over rows where both are set, all types
#   KEPT 1 when the day has a row passing the row filter
#   X   a caller-defined aggregate
KINDS = ("S", "P", "R", "G", "M", "SEN", "GGR", "KEPT", "X")


@dataclass(frozen=True)
class Component:
    kind: str
    arg: str | None = None
    cond: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        parts = [self.kind]
        if self.arg:
            parts.append(self.arg)
        if self.cond:
            parts.append("_".join(self.cond))
        return "__".join(parts)


def condition(atoms: tuple[str, ...], semantics: Semantics) -> Column | None:
    """Turn condition atoms into a Column: ``fdN`` first days, ``gapN`` gap
    horizon, ``mob`` mobile channel."""
    out: Column | None = None
    for atom in atoms:
        if atom == "mob":
            c = is_mobile("wherechannel", semantics)
        elif atom.startswith("fd"):
            c = first_days(int(atom[2:]), "playerseniority", semantics)
        elif atom.startswith("gap"):
            c = gap_horizon(int(atom[3:]), "playerseniority", semantics)
        else:
            raise ValueError(f"unknown condition atom {atom!r}")
        out = c if out is None else (out & c)
    return out


def cents_column(measure: str) -> str:
    """Name of the per-row whole-cents column of a money measure."""
    return f"_cents_{measure}"


def _and(*cs: Column | None) -> Column | None:
    out = None
    for c in cs:
        if c is None:
            continue
        out = c if out is None else (out & c)
    return out


def component_expr(
    comp: Component,
    semantics: Semantics = DEFAULT,
    row_filter: Column | None = None,
    custom: dict[str, Column] | None = None,
    play: Column | None = None,
) -> Column:
    """The daily aggregate of one component. ``play`` is the play-row test,
    passed in when many components share it."""
    if play is None:
        play = is_play("type", semantics)
    day_base = play if semantics.day_flags_need_play else None
    cond = condition(comp.cond, semantics)
    k = comp.kind
    if k == "S":
        test = _and(play, cond, row_filter)
        return F.sum(F.when(test, F.col(cents_column(comp.arg))).otherwise(F.lit(0)))
    if k == "P":
        test = _and(day_base, cond, row_filter)
        if test is None:
            return F.max(F.lit(1))
        return F.max(F.when(test, F.lit(1)).otherwise(F.lit(0)))
    if k == "R":
        return F.count(F.when(_and(play, cond, row_filter), F.col(comp.arg)))
    if k == "G":
        raise ValueError("distinct components come from the value-days table; use daily_components")
    if k == "M":
        test = _and(cond, row_filter)
        x = F.col(comp.arg)
        return F.avg(x if test is None else F.when(test, x))
    if k == "SEN":
        test = _and(day_base, row_filter)
        s = F.col("playerseniority")
        return F.max(s if test is None else F.when(test, s))
    if k == "GGR":
        wag, win = F.col("magnvalconv"), F.col("magnwinconv")
        test = _and(wag.isNotNull() & win.isNotNull(), row_filter)
        return F.sum(F.when(test, wag - win))
    if k == "KEPT":
        if row_filter is None:
            return F.max(F.lit(1))
        return F.max(F.when(row_filter, F.lit(1)).otherwise(F.lit(0)))
    if k == "X":
        if not custom or comp.arg not in custom:
            raise ValueError(f"no aggregate given for custom component {comp.arg!r}")
        return custom[comp.arg]
    raise ValueError(f"unknown component kind {k!r}")


def daily_components(
    actions: DataFrame,
    components: "list[Component] | tuple[Component, ...]",
    semantics: Semantics = DEFAULT,
    row_filter: Column | None = None,
    custom: dict[str, Column] | None = None,
    new_values: "dict[str, str] | None" = None,
) -> DataFrame:
    """One row per (player, day) with at least one action row, of any type,
    holding the requested components. ``day`` is kept; nothing is dropped.

    ``new_values`` maps output names to dimension columns: each gets the
    number of that dimension's values first seen on the day (play rows
    passing the row filter). Distinct components and these counts share one
    value-days table (``operators.distinct``)."""
    seen: dict[str, Component] = {}
    for c in components:
        seen.setdefault(c.name, c)
    play = is_play("type", semantics)
    money = sorted({c.arg for c in seen.values() if c.kind == "S"})
    if money:
        types = dict((f.name, f.dataType) for f in actions.schema.fields)
        actions = actions.select("*", *[to_cents(m, types[m]).alias(cents_column(m)) for m in money])
    distinct = {n: c for n, c in seen.items() if c.kind == "G"}
    # Caller-defined aggregates can't carry the row filter inside: they are
    # taken over the filtered rows alone.
    apart = {n: c for n, c in seen.items() if c.kind == "X" and row_filter is not None}
    aggs = [
        component_expr(c, semantics, row_filter, custom, play).alias(n)
        for n, c in seen.items()
        if n not in distinct and n not in apart
    ]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    new_values = dict(new_values or {})
    # Counted values are joined in where the day's rows already are.
    rows = spread(actions, *KEY, "day") if distinct or new_values else actions
    out = rows.groupBy(*KEY, "day").agg(*aggs)
    if apart:
        own = [component_expr(c, semantics, None, custom, play).alias(n) for n, c in apart.items()]
        out = out.join(actions.where(row_filter).groupBy(*KEY, "day").agg(*own), [*KEY, "day"], "left")
    if distinct or new_values:
        flags = {n: (c.arg, condition(c.cond, semantics)) for n, c in distinct.items()}
        dims = sorted({d for d, _ in flags.values()} | set(new_values.values()))
        vd = value_days(actions, dims, flags, semantics, row_filter)
        if flags:
            out = _join_day(out, daily(vd, dims, flags), list(flags))
        if new_values:
            out = _join_day(out, new_per_day(vd, dims, new_values, actions), list(new_values))
    keep = [n for n in seen if n in out.columns] + list(new_values)
    return out.select(*KEY, "day", *keep, *(["_rows"] if not seen else []))


def _join_day(left: DataFrame, right: DataFrame, counts: list[str]) -> DataFrame:
    """Left join per (player, day) counts, reading a missing day as 0."""
    on = [left[k] == right[k] for k in (*KEY, "day")]
    return left.join(right, on, "left").select(
        left["*"], *[F.coalesce(right[n], F.lit(0)).alias(n) for n in counts]
    )


def daily_totals(actions: DataFrame) -> DataFrame:
    """Player-day totals over all action types: wagered, won (NULL only when
    every amount of the day is NULL) and the highest delivered seniority."""
    return actions.groupBy(*KEY, "day").agg(*_totals())


def _totals() -> list[Column]:
    return [
        F.sum("magnvalconv").cast("decimal(28,2)").alias("magnvalconv"),
        F.sum("magnwinconv").cast("decimal(28,2)").alias("magnwinconv"),
        F.max("playerseniority").cast("int").alias("playerseniority"),
    ]


def daily_helpers(
    actions: DataFrame,
    horizons: "tuple[int, ...]" = (7, 14, 30),
    gap_horizons: "tuple[int, ...]" = (7, 14),
    cohort: "Cohort | None" = None,
    semantics: Semantics = DEFAULT,
) -> DataFrame:
    """The player-day totals with the columns that two-stage KPIs are built
    from: day flags (``nday_*_pp``, 1 or NULL) and the day's mean play gaps,
    overall and in the player's first days. ``cohort`` keeps whole players.
    """
    play = is_play("type", semantics)
    gaps = {"d2Play": "playerd2play", "d2PlayGame": "playerd2playgame", "d2PlayGameType": "playerd2playgametype"}
    flags = [
        F.max(F.when(play & first_days(n, semantics=semantics), F.lit(1))).alias(f"nday_df{n:02d}_pp")
        for n in horizons
    ]
    early = [
        F.avg(F.when(gap_horizon(n, semantics=semantics), F.col(c))).alias(f"{name}_df{n:02d}")
        for n in gap_horizons
        for name, c in gaps.items()
    ]
    out = actions.groupBy(*KEY, "day").agg(
        *_totals(), *flags, F.max(F.when(play, F.lit(1))).alias("nday_hist_pp"), *early,
        *[F.avg(c).alias(c) for c in gaps.values()],
    )
    if cohort is not None:
        columns = out.columns
        out = out.withColumn("_in", cohort.player_flag_window(order="day")).where("_in").select(*columns)
    return out
