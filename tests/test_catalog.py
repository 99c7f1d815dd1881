"""Catalog contents and selection rules."""

import pytest
from pyspark.sql import functions as F

from table_compare import data_dir
from playerlens import CATALOG, CustomKpi, player_profile, player_timeseries
from playerlens.plans.catalog import BY_NAME, select_kpis
from playerlens.sources.tables import Tables


@pytest.fixture(scope="module")
def actions(spark):
    return Tables(spark, data_dir("sf0.001")).actions


def test_catalog_has_116_unique_names():
    names = [k.name for k in CATALOG]
    assert len(names) == 116
    assert len(set(names)) == 116


def test_labels_are_flagged():
    assert {k.name for k in CATALOG if k.label} == {"churned", "maxdate", "ggr_after_today"}


def test_unknown_and_empty_selections_raise():
    with pytest.raises(ValueError):
        select_kpis(["noSuchKpi"])
    with pytest.raises(ValueError):
        select_kpis(["wagConv_hist"], exclude=["noSuchKpi"])
    with pytest.raises(ValueError):
        select_kpis(["wagConv_hist"], exclude=["wagConv_hist"])


def test_request_order_and_exclusion(actions):
    df = player_profile(actions, features=["nday_hist", "wagConv_hist", "retRatio_hist"], exclude=["retRatio_hist"])
    assert df.columns == ["playerid", "customerid", "clientid", "nday_hist", "wagConv_hist"]


def test_all_skips_kpis_missing_parameters_but_naming_one_raises(actions):
    cols = player_profile(actions).columns
    assert "wagConv_d07" not in cols and "churned" not in cols and "wagConv_hist" in cols
    with pytest.raises(ValueError):
        player_profile(actions, features=["wagConv_d07"])
    with pytest.raises(ValueError):
        player_timeseries(actions, features=["churned"])


def test_every_name_resolves_in_some_shape(actions):
    prof = set(player_profile(actions, as_of="2025-06-30", churn_cutoff="2025-06-01").columns)
    ts = set(player_timeseries(actions, churn_cutoff="2025-06-01").columns)
    for k in CATALOG:
        assert set(k.outputs) & (prof | ts), k.name
    assert {"ggr_to_today", "ggr_after_today"} <= ts


def test_custom_kpi_is_per_call(actions):
    dep = CustomKpi(
        "depositConv_hist",
        F.sum(F.when(F.upper("type") == "DEPOSIT", F.coalesce("magnvalconv", F.lit(0))).otherwise(F.lit(0))),
        kind="money",
    )
    with_custom = player_profile(actions, features=["wagConv_hist"], extra_kpis=[dep])
    assert with_custom.columns[-1] == "depositConv_hist"
    assert "depositConv_hist" not in BY_NAME
    assert "depositConv_hist" not in player_profile(actions, features=["wagConv_hist"]).columns
    ts = player_timeseries(actions, features=["wagConv_hist"], extra_kpis=[dep])
    assert str(ts.schema["depositConv_hist"].dataType) == "DecimalType(28,2)"
