"""Plan shape: built-in operators only, pruned scans, pushed filters."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from table_compare import data_dir
from playerlens import player_profile, player_timeseries
from playerlens.sources.tables import Tables

# Operators that would mean Python in the hot path, row multiplication,
# an aggregate outside generated code, or an all-pairs join.
FORBIDDEN = (
    "PythonUDF",
    "BatchEvalPython",
    "ArrowEvalPython",
    "Expand",
    "ObjectHashAggregate",
    "SortAggregate",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def _full_profile(t):
    return player_profile(
        t.actions, snapshot=t.snapshot, other_snapshot=t.other_snapshot,
        other_totals=("deposithistconv",), as_of="2025-06-30", churn_cutoff="2025-06-01",
    )


def _full_series(t):
    return player_timeseries(t.actions, churn_cutoff="2025-06-01")


@pytest.mark.parametrize("build", [_full_profile, _full_series], ids=["profile", "timeseries"])
def test_full_catalog_plans_use_no_forbidden_operator(tables, build):
    text = plan_text(build(tables))
    found = [op for op in FORBIDDEN if re.search(rf"\b{op}\b", text)]
    assert not found, found


def test_scan_reads_only_needed_columns(tables):
    df = player_profile(tables.actions, features=["wagConv_hist", "nday_hist"])
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(df))
    assert schemas
    for s in schemas:
        cols = {f.split(":")[0] for f in s.split(",")}
        assert not cols & {"magnwinconv", "wherechannel", "objprod", "playerd2play"}, cols


def test_pre_filter_reaches_the_scan(tables):
    df = player_profile(
        tables.actions, features=["wagConv_hist"], pre_filter=F.col("day") >= F.lit(dt.date(2025, 3, 1))
    )
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan_text(df))
    assert any("day" in p for p in pushed), pushed
