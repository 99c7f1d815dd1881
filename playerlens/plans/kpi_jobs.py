"""Ready-made KPI jobs over a folder of tables.

Each function takes a session and the folder holding ``daily_action``,
``player_profile``, ``player_profile_other`` and ``game_catalog`` as
``<name>.parquet`` and returns a lazy DataFrame. They fix the business
parameters used for the standard reports: the as-of day and churn cutoff of
the reporting period and the activity window of the current cohort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.operators.cohorts import Cohort
from playerlens.operators.rollup import daily_totals
from playerlens.plans.catalog import FAMILIES, CustomKpi
from playerlens.plans.profile import player_profile
from playerlens.plans.timeseries import player_timeseries
from playerlens.semantics import KEY, LEGACY
from playerlens.sources.adhoc import run_sql
from playerlens.sources.tables import Tables

# Reporting parameters: last day of the period, churn cutoff, current cohort.
AS_OF = _dt.date(2025, 6, 30)
CHURN_CUTOFF = _dt.date(2025, 6, 1)
COHORT_START = _dt.date(2025, 5, 15)
COHORT_END = _dt.date(2025, 5, 31)


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------- core


def player_profile_core(spark, folder) -> DataFrame:
    """First-week wager, lifetime wager, active days and retention per player."""
    return player_profile(
        _t(spark, folder).actions, features=["wagConv_df07", "wagConv_hist", "nday_hist", "retRatio_hist"]
    )


def daily_rollup(spark, folder) -> DataFrame:
    """Player-day totals over all action types."""
    return daily_totals(_t(spark, folder).actions)


def player_profile_all(spark, folder) -> DataFrame:
    """Every profile KPI: from the snapshot where it has the KPI, else from
    actions; the second snapshot adds lifetime deposits, withdrawals, bonuses."""
    t = _t(spark, folder)
    return player_profile(
        t.actions,
        snapshot=t.snapshot,
        other_snapshot=t.other_snapshot,
        other_totals=("deposithistconv", "withdrawhistconv", "bonushistconv"),
        as_of=AS_OF,
        churn_cutoff=CHURN_CUTOFF,
    )


def player_profile_all_actions(spark, folder) -> DataFrame:
    """Every profile KPI from actions alone (no snapshot join)."""
    return player_profile(_t(spark, folder).actions, as_of=AS_OF, churn_cutoff=CHURN_CUTOFF)


def player_timeseries_all(spark, folder) -> DataFrame:
    """Every time-series KPI, including labels and revenue."""
    return player_timeseries(_t(spark, folder).actions, churn_cutoff=CHURN_CUTOFF)


# ---------------------------------------------------------------- families


def _profile_family(spark, folder, names, **kw) -> DataFrame:
    return player_profile(_t(spark, folder).actions, features=list(names), **kw)


def _ts_family(spark, folder, names, **kw) -> DataFrame:
    return player_timeseries(_t(spark, folder).actions, features=list(names), **kw)


def profile_retention(spark, folder):
    return _profile_family(spark, folder, ["playerseniority", "retRatio_hist", "retRatio_df07", "retRatio_df14", "retRatio_df30"])


def profile_retention_recent(spark, folder):
    return _profile_family(spark, folder, ["retRatio_d07", "retRatio_d14", "retRatio_d30"], as_of=AS_OF)


def profile_first_days(spark, folder):
    return _profile_family(spark, folder, FAMILIES["first_days"])


def profile_first_days_ratio(spark, folder):
    return _profile_family(spark, folder, FAMILIES["first_days_ratio"])


def profile_trailing_calendar(spark, folder):
    return _profile_family(spark, folder, FAMILIES["trailing"], as_of=AS_OF)


def profile_trailing_ratio(spark, folder):
    return _profile_family(spark, folder, FAMILIES["trailing_ratio"], as_of=AS_OF)


def profile_mobile(spark, folder):
    return _profile_family(spark, folder, FAMILIES["mobile"], as_of=AS_OF)


MOBILE_RATIO_ORDER = [
    "wagConvMob_df07to30", "wagConvMob_d07to30", "wagConvMobRatio_d07", "wagConvMobRatio_d30",
    "wagConvMobRatio_hist", "wagConvHistMob_ratio",
    "winConvMob_df07to30", "winConvMob_d07to30", "winConvMobRatio_d07", "winConvMobRatio_d30",
    "winConvMobRatio_hist", "winConvHistMob_ratio",
]


def profile_mobile_ratio(spark, folder):
    return _profile_family(spark, folder, MOBILE_RATIO_ORDER, as_of=AS_OF)


def profile_per_active_day(spark, folder):
    return _profile_family(spark, folder, FAMILIES["per_active_day"])


def profile_per_action(spark, folder):
    return _profile_family(spark, folder, FAMILIES["per_action"])


def profile_per_distinct(spark, folder):
    return _profile_family(
        spark, folder, ["wagConvHist_byGameId", "wagConvHist_byProd", "winConvHist_byGameId", "winConvHist_byProd"]
    )


def profile_active_days(spark, folder):
    return _profile_family(spark, folder, FAMILIES["active_days"])


BREADTH_ORDER = [
    "ngame_df0", "ngame_df07", "ngame_df14", "ngame_df30", "ngame_hist",
    "nprod_df0", "nprod_df07", "nprod_df14", "nprod_df30", "nprod_hist", "ngame_df07to30",
]


def profile_breadth(spark, folder):
    return _profile_family(spark, folder, BREADTH_ORDER)


def profile_frequency(spark, folder):
    return _profile_family(spark, folder, FAMILIES["frequency"])


def profile_churn(spark, folder):
    return _profile_family(spark, folder, ["maxdate", "churned"], churn_cutoff=CHURN_CUTOFF)


def ts_retention(spark, folder):
    return _ts_family(spark, folder, FAMILIES["retention"])


def ts_lifetime(spark, folder):
    return _ts_family(spark, folder, FAMILIES["lifetime"])


def ts_first_days(spark, folder):
    return _ts_family(spark, folder, FAMILIES["first_days"])


def ts_first_days_ratio(spark, folder):
    return _ts_family(spark, folder, FAMILIES["first_days_ratio"])


def ts_trailing_rows(spark, folder):
    return _ts_family(spark, folder, FAMILIES["trailing"])


def ts_trailing_calendar(spark, folder):
    return _ts_family(spark, folder, FAMILIES["trailing"], trailing="calendar")


def ts_trailing_ratio(spark, folder):
    return _ts_family(spark, folder, FAMILIES["trailing_ratio"])


def ts_mobile(spark, folder):
    return _ts_family(spark, folder, FAMILIES["mobile"])


def ts_mobile_ratio(spark, folder):
    return _ts_family(spark, folder, MOBILE_RATIO_ORDER)


def ts_per_active_day(spark, folder):
    return _ts_family(spark, folder, FAMILIES["per_active_day"])


def ts_per_action(spark, folder):
    return _ts_family(spark, folder, FAMILIES["per_action"])


def ts_per_distinct(spark, folder):
    return _ts_family(
        spark, folder, ["wagConvHist_byGameId", "wagConvHist_byProd", "winConvHist_byGameId", "winConvHist_byProd"]
    )


def ts_active_days(spark, folder):
    return _ts_family(spark, folder, FAMILIES["active_days"])


def ts_breadth(spark, folder):
    return _ts_family(spark, folder, BREADTH_ORDER)


def ts_frequency(spark, folder):
    return _ts_family(spark, folder, FAMILIES["frequency"])


def ts_churn_labels(spark, folder):
    return _ts_family(spark, folder, ["maxdate", "churned"], churn_cutoff=CHURN_CUTOFF)


def ts_revenue(spark, folder):
    return _ts_family(spark, folder, ["ggr_to_today", "ggr_after_today"])


def ts_limit(spark, folder, n: int = 1000):
    """The first n rows of the running lifetime-wager series, in key order."""
    return _ts_family(spark, folder, ["wagConv_hist"], limit=n)


# ---------------------------------------------------------------- filters and cohorts


def _cohort(mode="last_day", inverse=False) -> Cohort:
    return Cohort(COHORT_START, COHORT_END, mode, inverse)


def cohort_last_day(spark, folder):
    return _profile_family(spark, folder, ["wagConv_hist", "nday_hist"], cohort=_cohort())


def cohort_inverse(spark, folder):
    return _profile_family(spark, folder, ["wagConv_hist", "nday_hist"], cohort=_cohort(inverse=True))


def cohort_any_day(spark, folder):
    return _ts_family(spark, folder, ["wagConv_hist"], cohort=_cohort("any_day"))


def filter_pre(spark, folder):
    """Internet-channel history only: the filter runs before every window."""
    return _ts_family(spark, folder, ["wagConv_hist", "nday_hist"], pre_filter=F.col("wherechannel") == "Internet")


def filter_post(spark, folder):
    """Full-history running totals, then June rows above 100."""
    return _ts_family(
        spark,
        folder,
        ["wagConv_hist"],
        post_filter=(F.col("day") >= F.lit(_dt.date(2025, 6, 1))) & (F.col("wagConv_hist") > 100),
    )


def filter_rows(spark, folder):
    """Casino rows of the last-day cohort; the cohort sees every row first."""
    return _profile_family(
        spark, folder, ["wagConv_hist", "nday_hist"], cohort=_cohort(), row_filter=F.col("objprod") == "casino"
    )


def exclude_kpis(spark, folder):
    return _profile_family(
        spark,
        folder,
        ["playerseniority", "retRatio_hist", "retRatio_df07", "retRatio_df14", "retRatio_df30"],
        exclude=["retRatio_hist", "playerseniority"],
    )


def deposits_kpi() -> CustomKpi:
    """Lifetime deposits: amount summed over DEPOSIT rows (not a play type)."""
    return CustomKpi(
        "depositConv_hist",
        F.sum(F.when(F.upper(F.col("type")) == "DEPOSIT", F.coalesce(F.col("magnvalconv"), F.lit(0))).otherwise(F.lit(0))),
        kind="money",
    )


def custom_kpi(spark, folder):
    return _profile_family(spark, folder, ["wagConv_hist"], extra_kpis=[deposits_kpi()])


# ---------------------------------------------------------------- snapshots


def _snapshot_only(spark, folder, names, **kw):
    return player_profile(snapshot=_t(spark, folder).snapshot, features=list(names), **kw)


def snapshot_filter(spark, folder):
    return _snapshot_only(spark, folder, ["wagConv_hist", "winConv_hist"], snapshot_filter=F.col("channel") == "Internet")


def profile_from_snapshot(spark, folder):
    names = [
        "wagConv_hist", "winConv_hist", "wagConv_d0", "wagConv_d01", "wagConv_d07", "wagConv_d30",
        "winConv_d0", "winConv_d01", "winConv_d07", "winConv_d30",
        "wagConv_d0to07", "wagConv_d07to30", "winConv_d0to07", "winConv_d07to30",
    ]
    return _snapshot_only(spark, folder, names)


def profile_snapshot_mobile(spark, folder):
    names = [
        "wagConvMob_d07", "wagConvMob_d30", "wagConvMob_hist", "winConvMob_d07", "winConvMob_d30", "winConvMob_hist",
        "wagConvMob_d07to30", "wagConvMobRatio_d07", "wagConvMobRatio_d30", "wagConvMobRatio_hist",
        "winConvMob_d07to30", "winConvMobRatio_d07", "winConvMobRatio_d30", "winConvMobRatio_hist",
    ]
    return _snapshot_only(spark, folder, names)


def profile_snapshot_breadth(spark, folder):
    names = ["ngame_hist", "nprod_hist", "wagConvHist_byGameId", "wagConvHist_byProd", "winConvHist_byGameId", "winConvHist_byProd"]
    return _snapshot_only(spark, folder, names)


def profile_snapshot_legacy(spark, folder):
    return _snapshot_only(spark, folder, ["wagConv_hist", "winConv_hist", "wagConvMob_hist"], semantics=LEGACY)


def profile_two_snapshots(spark, folder):
    t = _t(spark, folder)
    return player_profile(
        snapshot=t.snapshot, other_snapshot=t.other_snapshot, features=["wagConv_hist"], other_totals=["deposithistconv"]
    )


def player_profile_snapshot_join(spark, folder):
    """Lifetime wager from the snapshot beside first-week wager and active days
    from actions, for players in both."""
    t = _t(spark, folder)
    out = player_profile(t.actions, snapshot=t.snapshot, features=["wagConv_hist", "wagConv_df07", "nday_hist"])
    return out.withColumn("wagConv_hist", F.col("wagConv_hist").cast("decimal(28,2)"))


# ---------------------------------------------------------------- legacy


def profile_legacy(spark, folder):
    return _profile_family(
        spark, folder, ["wagConv_df07", "winConv_hist", "wagConvMob_hist", "nday_hist", "retRatio_df07"], semantics=LEGACY
    )


def ts_legacy(spark, folder):
    return _ts_family(spark, folder, ["wagConv_df07", "winConv_hist", "wagConvMob_hist", "nday_hist"], semantics=LEGACY)


# ---------------------------------------------------------------- ad-hoc SQL

ADHOC_EXAMPLE = """
SELECT a.clientid,
       count(DISTINCT a.playerid, a.customerid) AS players,
       sum(coalesce(a.magnvalconv, 0)) AS wagered,
       (SELECT sum(coalesce(s.waghistconv, 0)) FROM player_profile s) AS snapshot_wagered
FROM daily_action a
WHERE a.day <= :as_of
GROUP BY a.clientid
"""


def adhoc_sql(spark, folder, query: str = ADHOC_EXAMPLE, args: "dict | None" = None):
    """A caller's SQL over the actions and the snapshot, by table name."""
    t = _t(spark, folder)
    return run_sql(
        spark,
        query,
        {"daily_action": t.actions, "player_profile": t.snapshot},
        args if args is not None else {"as_of": AS_OF},
    )
