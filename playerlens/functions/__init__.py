"""Column-level helpers: predicates, guarded divisions and horizon tests.

Everything here returns a :class:`pyspark.sql.Column` built from
``pyspark.sql.functions``, so it stays inside whole-stage codegen.
"""

from playerlens.functions.columns import (
    calendar_window,
    div0,
    first_days,
    gap_horizon,
    is_mobile,
    is_play,
    ratio,
    to_date_lit,
)

__all__ = [
    "calendar_window",
    "div0",
    "first_days",
    "gap_horizon",
    "is_mobile",
    "is_play",
    "ratio",
    "to_date_lit",
]
