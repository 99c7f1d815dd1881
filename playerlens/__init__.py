"""playerlens: player KPIs for online-gaming activity, computed on Spark.

Main entry points:

* :func:`player_profile` - one row per player with selected KPIs.
* :func:`player_timeseries` - one row per player and active day.
* :func:`daily_totals` - the player-day rollup of amounts and seniority.
* :func:`run_sql` - a caller's SQL over named inputs.
"""

from playerlens.operators.cohorts import Cohort
from playerlens.operators.rollup import daily_totals
from playerlens.plans.catalog import CATALOG, FAMILIES, CustomKpi
from playerlens.plans.profile import player_profile
from playerlens.plans.timeseries import player_timeseries
from playerlens.semantics import DEFAULT, KEY, LEGACY, Semantics
from playerlens.sources.adhoc import run_sql

__all__ = [
    "CATALOG",
    "Cohort",
    "CustomKpi",
    "DEFAULT",
    "FAMILIES",
    "KEY",
    "LEGACY",
    "Semantics",
    "daily_totals",
    "player_profile",
    "player_timeseries",
    "run_sql",
]
