"""Row filters and cohorts together with custom KPIs and snapshots."""

import pytest
from pyspark.sql import functions as F

from playerlens import Cohort, player_profile
from playerlens.plans.catalog import CustomKpi
from playerlens.semantics import KEY
from playerlens.sources.tables import Tables
from table_compare import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def keys(df):
    return {tuple(r) for r in df.select(*KEY).collect()}


@pytest.mark.parametrize("how", ["inner", "left", "outer"])
def test_cohort_restricts_snapshot_kpis(tables, how):
    cohort = Cohort("2025-06-20", "2025-06-30")
    players = keys(player_profile(tables.actions, features=["nday_hist"], cohort=cohort))
    got = keys(player_profile(tables.actions, tables.snapshot, features=["wagConv_hist"], cohort=cohort, how=how))
    assert got and got <= players


def test_row_filter_reaches_custom_kpis(tables):
    deposit = F.upper("type") == "DEPOSIT"
    kpi = CustomKpi("deposits", F.sum(F.when(deposit, F.coalesce("magnvalconv", F.lit(0))).otherwise(0)))
    mobile = F.col("wherechannel") == "Mobile"
    got = player_profile(tables.actions, features=["nday_hist", "deposits"], extra_kpis=[kpi], row_filter=mobile)
    expect = tables.actions.where(mobile & deposit).agg(F.sum("magnvalconv")).first()[0]
    assert got.agg(F.sum("deposits")).first()[0] == expect
