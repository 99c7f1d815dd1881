from __future__ import annotations

import datetime as _dt

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.semantics import DEFAULT, Semantics


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_lit(value: "str | _dt.date | Column") -> Column:
    """A date literal from ``'YYYY-MM-DD'``, a ``date`` or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.lit(_dt.date.fromisoformat(str(value)))


def is_play(type_col: "str | Column" = "type", semantics: Semantics = DEFAULT) -> Column:
    """Play row test: upper(type) is one of the play types (no trimming).

    A NULL type gives NULL, which ``F.when`` treats as false.
    """
    return F.upper(_col(type_col)).isin(list(semantics.play_types))


def is_mobile(channel_col: "str | Column" = "wherechannel", semantics: Semantics = DEFAULT) -> Column:
    """Mobile segment, case-sensitive; a NULL channel is never mobile."""
    c = _col(channel_col)
    if semantics.mobile == "mobile":
        return c == F.lit("Mobile")
    if semantics.mobile == "not_internet":
        return c != F.lit("Internet")
    raise ValueError(f"unknown mobile rule {semantics.mobile!r}")


def first_days(n: int, seniority: "str | Column" = "playerseniority", semantics: Semantics = DEFAULT) -> Column:
    """First-days horizon on seniority s: s = 0, s <= 1, then s <= N (or s < N)."""
    s = _col(seniority)
    if n == 0:
        return s == 0
    if n == 1:
        return s <= 1
    return s < n if semantics.first_days_exclusive else s <= n


def gap_horizon(n: int, seniority: "str | Column" = "playerseniority", semantics: Semantics = DEFAULT) -> Column:
    """Horizon of the days-between-plays KPIs: s < N (or s < N - 1)."""
    return _col(seniority) < (n - semantics.gap_bound_shift)


def calendar_window(n: int, as_of, day: "str | Column" = "day") -> Column:
    """Calendar horizon ending on ``as_of`` (L): day = L for n = 0,
    L-1 <= day <= L for n = 1, else L-n < day <= L."""
    d = _col(day)
    last = to_date_lit(as_of)
    if n == 0:
        return d == last
    if n == 1:
        return (d >= F.date_sub(last, 1)) & (d <= last)
    return (d > F.date_sub(last, n)) & (d <= last)


def ratio(a: Column, b: Column) -> Column:
    """a / b as double when b > 0, else 0."""
    bd = b.cast("double")
    return F.when(bd > 0, a.cast("double") / bd).otherwise(F.lit(0.0))


def div0(a: Column, b: Column) -> Column:
    """a / b as double; 0 when either side is NULL or b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


# Money is summed as whole cents in 64-bit integers. Spark sums a
# decimal(18,2) column into decimal(28,2), which no longer fits a long, so
# every row would go through BigDecimal arithmetic; integer cents keep the
# aggregation on primitive longs and stay exact. A total beyond 2^63 cents
# fails loudly under ANSI arithmetic instead of wrapping.
CENT = Decimal("0.01")


def to_cents(x: "str | Column", dtype: T.DataType) -> Column:
    """Whole cents of a money column as a long, NULL read as 0.

    Exact for decimals with at most two decimal places; other numeric
    types are rounded half-up to the cent.
    """
    c = _col(x)
    if isinstance(dtype, T.DecimalType) and dtype.scale <= 2 and dtype.precision - dtype.scale <= 16:
        cents = (c * F.lit(100)).cast("long")
    else:
        cents = (F.round(c.cast("decimal(38,4)"), 2) * F.lit(100)).cast("long")
    return F.coalesce(cents, F.lit(0).cast("long"))


def from_cents(cents: Column) -> Column:
    """A sum of cents back as decimal(38,2), exactly."""
    return cents.cast("decimal(38,0)") * F.lit(CENT)
