"""The KPI catalog: 116 named player KPIs, each defined once.

A KPI is a formula over a small vocabulary of measures (see :class:`Evaluator`):
``S`` sums an amount over play rows, ``DAYS`` counts active days, ``ROWS``
counts play rows naming a game or product, and so on. The same formula yields

* a **profile** column (one value per player) when evaluated over the
  player-day rollup with ``groupBy``,
* a **time-series** column (one value per player and active day) when
  evaluated with running, trailing and whole-history windows, and
* a **snapshot** column when the measures it uses exist in the pre-aggregated
  snapshot (lifetime and last-0/1/7/30-day totals per type, channel, game).

Names are the user-facing contract and are kept exactly. The catalog is an
immutable tuple; callers add their own KPIs per call (:class:`CustomKpi`).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from playerlens.functions.columns import div0, ratio


class NotAvailable(Exception):
    """The KPI cannot be computed from this source or in this output shape."""


class MissingParameter(NotAvailable):
    """The KPI needs a parameter (as-of day, churn cutoff) that was not given."""


class Evaluator:
    """Vocabulary of the KPI formulas. Each method returns a Column.

    Measures ``m`` are ``"wag"`` (amount staked) and ``"win"`` (amount won).
    Conditions are atoms: ``fdN`` (first N days), ``mob`` (mobile channel),
    ``gapN`` (the gap KPIs' horizon). Dimensions are ``"game"`` and ``"prod"``.
    """

    def S(self, m: str, *cond: str) -> Column:  # lifetime or running sum
        raise NotAvailable

    def S_recent(self, m: str, n: int, *cond: str) -> Column:  # last-n-days sum
        raise NotAvailable

    def DAYS(self, *cond: str) -> Column:
        raise NotAvailable

    def DAYS_recent(self, n: int) -> Column:
        raise NotAvailable

    def ROWS(self, dim: str, *cond: str) -> Column:
        raise NotAvailable

    def GSUM(self, dim: str, *cond: str) -> Column:  # sum of per-day distinct counts
        raise NotAvailable

    def DISTINCT(self, dim: str) -> Column:  # true distinct count (so far)
        raise NotAvailable

    def breadth_hist(self, dim: str) -> Column:
        raise NotAvailable

    def MEAN(self, col: str, *cond: str) -> Column:  # mean of daily means
        raise NotAvailable

    def seniority(self) -> Column:
        raise NotAvailable

    def seniority_so_far(self) -> Column:
        raise NotAvailable

    def last_play(self) -> Column:
        raise NotAvailable

    def churn_cutoff(self) -> Column:
        raise MissingParameter("churn_cutoff")

    def ggr_to_today(self) -> Column:
        raise NotAvailable

    def ggr_after_today(self) -> Column:
        raise NotAvailable

    def custom(self, kpi: "CustomKpi") -> Column:
        raise NotAvailable


Formula = Callable[[Evaluator], "Column | list[tuple[str, Column]]"]


@dataclass(frozen=True)
class Kpi:
    name: str
    family: str
    formula: Formula
    # Output type: money, count, ratio, int or date.
    kind: str
    # Reads rows after the current day in a time series; keep out of model inputs.
    label: bool = False
    # Extra output columns besides the KPI itself, in order.
    columns: tuple[str, ...] = ()

    @property
    def outputs(self) -> tuple[str, ...]:
        return self.columns or (self.name,)


@dataclass(frozen=True)
class CustomKpi:
    """A caller-defined KPI.

    ``daily`` is an aggregate over one player-day's action rows (for example
    ``F.sum(F.when(F.upper("type") == "DEPOSIT", F.coalesce("magnvalconv", F.lit(0))).otherwise(0))``).
    The profile combines the daily values with ``profile`` (``sum``, ``max``,
    ``min`` or ``avg``); the time series with the same function over the
    player's days so far. ``kind`` sets the output type as for built-ins.
    """

    name: str
    daily: Column
    profile: str = "sum"
    kind: str | None = None
    family: str = "custom"


def _fd(n: int) -> str:
    return f"fd{n}"


# Amount columns of the actions table and of the snapshot, per measure.
MEASURE_ACTION = {"wag": "magnvalconv", "win": "magnwinconv"}
MEASURE_SNAPSHOT = {"wag": "waghistconv", "win": "winhistconv"}
# Snapshot trailing columns per measure and horizon in days.
SNAPSHOT_RECENT = {
    ("wag", 0): "wagd0conv", ("wag", 1): "wagd1conv", ("wag", 7): "wagd7conv", ("wag", 30): "wagd30conv",
    ("win", 0): "wind0conv", ("win", 1): "wind1conv", ("win", 7): "wind7conv", ("win", 30): "wind30conv",
}
DIMENSION_ACTION = {"game": "objgameid", "prod": "objprod"}
DIMENSION_SNAPSHOT = {"game": "gameid", "prod": "prod"}
GAP_COLUMNS = {"d2Play": "playerd2play", "d2PlayGame": "playerd2playgame", "d2PlayGameType": "playerd2playgametype"}


def _build() -> tuple[Kpi, ...]:
    out: list[Kpi] = []

    def add(name, family, formula, kind, **kw):
        out.append(Kpi(name, family, formula, kind, **kw))

    # F1 retention: tenure and share of days played.
    add("playerseniority", "retention", lambda e: e.seniority(), "int")
    add(
        "retRatio_hist",
        "retention",
        lambda e: F.try_divide(e.DAYS().cast("double"), (e.seniority_so_far() + 1).cast("double")),
        "ratio",
    )
    for n in (7, 14, 30):
        add(f"retRatio_df{n:02d}", "retention", lambda e, n=n: e.DAYS(_fd(n)).cast("double") / F.lit(float(n)), "ratio")
    for n in (7, 14, 30):
        add(f"retRatio_d{n:02d}", "retention", lambda e, n=n: e.DAYS_recent(n).cast("double") / F.lit(float(n)), "ratio")

    # F2 lifetime totals.
    add("wagConv_hist", "lifetime", lambda e: e.S("wag"), "money")
    add("winConv_hist", "lifetime", lambda e: e.S("win"), "money")

    # F3 first days after start: day 0, days 0-1, first 7, 14, 30 days.
    first = (("df0", 0), ("df01", 1), ("df07", 7), ("df14", 14), ("df30", 30))
    for m in ("wag", "win"):
        for suffix, n in first:
            add(f"{m}Conv_{suffix}", "first_days", lambda e, m=m, n=n: e.S(m, _fd(n)), "money")

    # F4 front-loading: shorter first-days total over a longer one.
    fd_ratios = (("df0to07", 0, 7), ("df07to14", 7, 14), ("df07to30", 7, 30))
    for m in ("wag", "win"):
        for suffix, a, b in fd_ratios:
            add(
                f"{m}Conv_{suffix}",
                "first_days_ratio",
                lambda e, m=m, a=a, b=b: ratio(e.S(m, _fd(a)), e.S(m, _fd(b))),
                "ratio",
            )

    # F5 trailing: the last day, last 2, 7, 14 and 30 days.
    recent = (("d0", 0), ("d01", 1), ("d07", 7), ("d14", 14), ("d30", 30))
    for m in ("wag", "win"):
        for suffix, n in recent:
            add(f"{m}Conv_{suffix}", "trailing", lambda e, m=m, n=n: e.S_recent(m, n), "money")

    # F6 recent momentum.
    for m in ("wag", "win"):
        add(f"{m}Conv_d0to07", "trailing_ratio", lambda e, m=m: ratio(e.S_recent(m, 0), e.S_recent(m, 7)), "ratio")
        add(f"{m}Conv_d07to30", "trailing_ratio", lambda e, m=m: ratio(e.S_recent(m, 7), e.S_recent(m, 30)), "ratio")

    # F7 mobile channel amounts.
    for m in ("wag", "win"):
        for n in (7, 14, 30):
            add(f"{m}ConvMob_df{n:02d}", "mobile", lambda e, m=m, n=n: e.S(m, _fd(n), "mob"), "money")
        for n in (7, 30):
            add(f"{m}ConvMob_d{n:02d}", "mobile", lambda e, m=m, n=n: e.S_recent(m, n, "mob"), "money")
        add(f"{m}ConvMob_hist", "mobile", lambda e, m=m: e.S(m, "mob"), "money")

    # F8 mobile horizon ratios and mobile share of all channels.
    for m in ("wag", "win"):
        add(
            f"{m}ConvMob_df07to30",
            "mobile_ratio",
            lambda e, m=m: ratio(e.S(m, _fd(7), "mob"), e.S(m, _fd(30), "mob")),
            "ratio",
        )
        add(
            f"{m}ConvMob_d07to30",
            "mobile_ratio",
            lambda e, m=m: ratio(e.S_recent(m, 7, "mob"), e.S_recent(m, 30, "mob")),
            "ratio",
        )
        for n in (7, 30):
            add(
                f"{m}ConvMobRatio_d{n:02d}",
                "mobile_ratio",
                lambda e, m=m, n=n: ratio(e.S_recent(m, n, "mob"), e.S_recent(m, n)),
                "ratio",
            )
        add(f"{m}ConvMobRatio_hist", "mobile_ratio", lambda e, m=m: ratio(e.S(m, "mob"), e.S(m)), "ratio")
    for m in ("wag", "win"):
        # The older name of the lifetime mobile share.
        add(f"{m}ConvHistMob_ratio", "mobile_ratio", lambda e, m=m: ratio(e.S(m, "mob"), e.S(m)), "ratio")

    # F9 amount per active day.
    for m in ("wag", "win"):
        for n in (7, 14, 30):
            add(
                f"{m}Conv_byActDay_df{n:02d}",
                "per_active_day",
                lambda e, m=m, n=n: div0(e.S(m, _fd(n)), e.DAYS(_fd(n))),
                "ratio",
            )
        add(f"{m}ConvHist_byActDay", "per_active_day", lambda e, m=m: div0(e.S(m), e.DAYS()), "ratio")

    # F10 amount per play row naming a game or product.
    for m in ("wag", "win"):
        cap = m.capitalize()
        for dim, dname in (("game", "GameId"), ("prod", "Prod")):
            add(f"avgDay{cap}ConvHist_by{dname}", "per_action", lambda e, m=m, dim=dim: div0(e.S(m), e.ROWS(dim)), "ratio")
            for n in (7, 30):
                add(
                    f"avgDay{cap}Conv_df{n:02d}_by{dname}",
                    "per_action",
                    lambda e, m=m, dim=dim, n=n: div0(e.S(m, _fd(n)), e.ROWS(dim, _fd(n))),
                    "ratio",
                )

    # F11 amount per distinct game or product.
    for m in ("wag", "win"):
        for dim, dname in (("game", "GameId"), ("prod", "Prod")):
            add(f"{m}ConvHist_by{dname}", "per_distinct", lambda e, m=m, dim=dim: div0(e.S(m), e.DISTINCT(dim)), "ratio")

    # F12 active days.
    for n in (7, 14, 30):
        add(f"nday_df{n:02d}", "active_days", lambda e, n=n: e.DAYS(_fd(n)), "count")
    add("nday_hist", "active_days", lambda e: e.DAYS(), "count")

    # F13 breadth: per-day distinct games and products summed over days.
    for dim, prefix in (("game", "ngame"), ("prod", "nprod")):
        for suffix, n in (("df0", 0), ("df07", 7), ("df14", 14), ("df30", 30)):
            add(f"{prefix}_{suffix}", "breadth", lambda e, dim=dim, n=n: e.GSUM(dim, _fd(n)), "count")
        add(f"{prefix}_hist", "breadth", lambda e, dim=dim: e.breadth_hist(dim), "count")
        if dim == "game":
            add(
                "ngame_df07to30",
                "breadth",
                lambda e: ratio(e.GSUM("game", _fd(7)), e.GSUM("game", _fd(30))),
                "ratio",
            )

    # F14 frequency: mean of daily mean days between plays.
    for suffix, n in (("df07", 7), ("df14", 14), ("hist", None)):
        for prefix, col in GAP_COLUMNS.items():
            cond = () if n is None else (f"gap{n}",)
            add(f"{prefix}_{suffix}", "frequency", lambda e, col=col, cond=cond: e.MEAN(col, *cond), "ratio")

    # F15 churn: last play day against a cutoff.
    def churned(e: Evaluator) -> Column:
        diff = F.datediff(e.churn_cutoff(), e.last_play())
        return F.when(diff > 0, F.lit(1)).otherwise(F.lit(0))

    def maxdate(e: Evaluator):
        last = e.last_play()
        return [("maxdate", last), ("maxDiff", F.datediff(e.churn_cutoff(), last).cast("int"))]

    add("churned", "churn", churned, "int", label=True)
    add("maxdate", "churn", maxdate, "date", label=True, columns=("maxdate", "maxDiff"))

    # F16 revenue: gross gaming revenue to date and still to come.
    add("ggr_to_today", "revenue", lambda e: e.ggr_to_today(), "money")
    add("ggr_after_today", "revenue", lambda e: e.ggr_after_today(), "money", label=True)
    return tuple(out)


CATALOG: tuple[Kpi, ...] = _build()
BY_NAME: dict[str, Kpi] = {k.name: k for k in CATALOG}
FAMILIES: dict[str, tuple[str, ...]] = {}
for _k in CATALOG:
    FAMILIES.setdefault(_k.family, ())
    FAMILIES[_k.family] = FAMILIES[_k.family] + (_k.name,)


@dataclass(frozen=True)
class Selection:
    builtins: tuple[Kpi, ...]
    custom: tuple[CustomKpi, ...]
    explicit: bool
    order: tuple[str, ...] = field(default=())


def select_kpis(
    features: "list[str] | tuple[str, ...] | None" = None,
    exclude: "list[str] | tuple[str, ...]" = (),
    extra: "list[CustomKpi] | tuple[CustomKpi, ...]" = (),
) -> Selection:
    """Resolve a request into KPIs, in request order (catalog order for "all").

    Unknown names raise ``ValueError``, in ``features`` and in ``exclude``;
    so does a selection that ends up empty. Custom KPIs are always computed
    unless excluded, and may shadow a built-in name for this call only.
    """
    extra_by_name = {c.name: c for c in extra}
    known = set(BY_NAME) | set(extra_by_name)
    unknown = [n for n in list(features or []) + list(exclude) if n not in known]
    if unknown:
        raise ValueError(f"unknown KPI name(s): {unknown}")
    excluded = set(exclude)
    if features:
        names = [n for n in dict.fromkeys(features) if n not in excluded]
        explicit = True
    else:
        names = [k.name for k in CATALOG if k.name not in excluded and k.name not in extra_by_name]
        explicit = False
    for c in extra:
        if c.name not in names and c.name not in excluded:
            names.append(c.name)
    if not names:
        raise ValueError("the KPI selection is empty")
    builtins = tuple(BY_NAME[n] for n in names if n not in extra_by_name)
    custom = tuple(extra_by_name[n] for n in names if n in extra_by_name)
    return Selection(builtins, custom, explicit, tuple(names))


def output_type(kind: "str | None", source: str) -> "str | None":
    """Spark type of a KPI output by kind; money from the snapshot keeps its
    wider sum type."""
    if kind == "money":
        return "decimal(38,2)" if source == "snapshot" else "decimal(28,2)"
    return {"count": "bigint", "ratio": "double", "int": "int", "date": "date"}.get(kind or "")


def evaluate(kpi: Kpi, ev: Evaluator, source: str) -> list[tuple[str, Column]]:
    """Columns of one KPI under an evaluator, cast to the output types."""
    res = kpi.formula(ev)
    pairs = res if isinstance(res, list) else [(kpi.name, res)]
    out = []
    for name, col in pairs:
        if name == kpi.name:
            t = output_type(kpi.kind, source)
        else:
            t = "int"
        out.append((name, col.cast(t) if t else col))
    return out
