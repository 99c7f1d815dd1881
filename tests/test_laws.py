"""Properties that tie the outputs together."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_compare import data_dir
from playerlens import Cohort, player_profile, player_timeseries
from playerlens.plans import data_jobs, kpi_jobs
from playerlens.sources.tables import Tables

KEY = ["playerid", "customerid", "clientid"]
RUNNING = ["wagConv_hist", "winConv_hist", "wagConv_df07", "winConv_df30", "nday_hist", "nday_df14",
           "wagConvMob_hist", "wagConvHist_byActDay", "avgDayWinConv_df30_byProd", "ngame_df07",
           "wagConvHist_byGameId", "retRatio_hist", "d2Play_hist", "playerseniority"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def actions(spark, request):
    return Tables(spark, data_dir(request.param)).actions


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(a)))


def test_last_time_series_row_equals_profile(actions):
    ts = player_timeseries(actions, features=RUNNING)
    ts = ts.withColumn("_r", F.row_number().over(Window.partitionBy(*KEY).orderBy(F.desc("day"))))
    last = {tuple(r[k] for k in KEY): r for r in ts.where("_r = 1").collect()}
    prof = {tuple(r[k] for k in KEY): r for r in player_profile(actions, features=RUNNING).collect()}
    assert last.keys() == prof.keys()
    for key, p in prof.items():
        for c in RUNNING:
            if c == "playerseniority":
                continue
            assert _close(last[key][c], p[c]), (key, c, last[key][c], p[c])


def test_revenue_past_plus_future_is_constant(actions):
    ts = player_timeseries(actions, features=["ggr_to_today", "ggr_after_today"])
    total = ts.select(*KEY, (F.coalesce("ggr_to_today", F.lit(0)) + F.coalesce("ggr_after_today", F.lit(0))).alias("t"))
    assert total.groupBy(*KEY).agg(F.countDistinct("t").alias("n")).where("n > 1").count() == 0


def test_last_day_cohort_and_inverse_partition_players(spark):
    folder = data_dir("sf0.01")
    a = kpi_jobs.cohort_last_day(spark, folder).select(*KEY)
    b = kpi_jobs.cohort_inverse(spark, folder).select(*KEY)
    everyone = Tables(spark, folder).actions.select(*KEY).distinct()
    assert a.intersect(b).count() == 0
    assert a.union(b).distinct().subtract(everyone).count() == 0
    assert everyone.subtract(a.union(b)).count() == 0


def test_partitioning_does_not_change_results(spark, actions):
    base = player_profile(actions, features=RUNNING)
    shuffled = player_profile(actions.repartition(37, "type"), features=RUNNING)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_adding_later_days_changes_no_earlier_feature(actions):
    cut = F.lit(dt.date(2025, 4, 1))
    feats = ["wagConv_hist", "nday_hist", "wagConv_d07", "retRatio_hist", "wagConvHist_byGameId"]
    early = player_timeseries(actions.where(F.col("day") < cut), features=feats)
    full = player_timeseries(actions, features=feats).where(F.col("day") < cut)
    assert early.exceptAll(full).count() == 0 and full.exceptAll(early).count() == 0


def test_dedupe_copies_sum_to_input_rows(spark):
    folder = data_dir("odd")
    d = data_jobs.dedupe_daily_action(spark, folder)
    assert d.agg(F.sum("copies")).first()[0] == Tables(spark, folder).actions.count()


def test_snapshot_from_actions_agrees_with_action_profile(spark):
    from playerlens.operators.snapshot import build_snapshot

    actions = Tables(spark, data_dir("sf0.01")).actions
    snap = build_snapshot(actions, "2025-06-30")
    names = ["wagConv_hist", "winConv_hist", "wagConv_d07", "wagConv_d30", "wagConvMob_hist", "wagConvMobRatio_d07"]
    a = player_profile(actions, features=names, as_of="2025-06-30")
    s = player_profile(snapshot=snap, features=names)
    a_rows = {tuple(r[k] for k in KEY): r for r in a.collect()}
    for r in s.collect():
        k = tuple(r[c] for c in KEY)
        for c in names:
            assert _close(r[c], a_rows[k][c]), (k, c)


def test_any_day_cohort_keeps_history_before_range(spark):
    actions = Tables(spark, data_dir("sf0.01")).actions
    ts = player_timeseries(actions, features=["wagConv_hist"], cohort=Cohort("2025-05-15", "2025-05-31", "any_day"))
    assert ts.where(F.col("day") < F.lit(dt.date(2025, 5, 15))).count() > 0
