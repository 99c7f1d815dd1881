"""Approximate reports within their stated bounds, and player sampling."""

import math

import pytest
from pyspark.sql import functions as F

from table_compare import data_dir
from playerlens.plans import reports
from playerlens.sources.tables import Tables

KEY = ["playerid", "customerid", "clientid"]


def play():
    return F.upper("type").isin("WAGER", "WINNING", "SESSION")


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def actions(spark, request):
    return Tables(spark, data_dir(request.param)).actions


def test_approx_distinct_games_bound(actions):
    approx = reports.approx_distinct_games(actions)
    exact = actions.where(play()).groupBy(*KEY).agg(F.countDistinct("objgameid").alias("exact"))
    j = approx.join(exact, KEY, "full_outer")
    n = j.count()
    assert j.where(F.col("ngame_approx").isNull() | F.col("exact").isNull()).count() == 0
    assert j.where("ngame_approx < 0").count() == 0
    ok = j.where(F.abs(F.col("ngame_approx") - F.col("exact")) <= F.greatest(F.lit(1.0), 0.05 * F.col("exact"))).count()
    assert ok >= 0.95 * n


def test_approx_quantiles_rank_error(actions):
    got = {r.clientid: r for r in reports.approx_wager_quantiles(actions).collect()}
    w = actions.groupBy(*KEY).agg(
        F.sum(F.when(play(), F.coalesce("magnvalconv", F.lit(0))).otherwise(F.lit(0))).alias("w")
    )
    by_brand = {}
    for r in w.select("clientid", "w").collect():
        by_brand.setdefault(r.clientid, []).append(r.w)
    assert got.keys() == by_brand.keys()
    for brand, values in by_brand.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[brand][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (brand, col)


def test_sample_players_keeps_whole_histories(spark):
    actions = Tables(spark, data_dir("sf0.1")).actions
    sample = reports.sample_players(actions, 0.01)
    players = actions.select(*KEY).distinct().count()
    kept = sample.select(*KEY).distinct()
    k = kept.count()
    sd = math.sqrt(players * 0.01 * 0.99)
    assert abs(k - 0.01 * players) <= 4 * sd
    full = actions.join(kept, KEY, "left_semi")
    assert full.exceptAll(sample).count() == 0 and sample.exceptAll(full).count() == 0
    again = reports.sample_players(actions, 0.01)
    assert again.exceptAll(sample).count() == 0
