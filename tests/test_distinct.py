"""Distinct counts from the value-days table against a brute-force count."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from playerlens.operators.rollup import Component, daily_components

D = dt.date


def _rows(spark):
    # Made-up actions: repeated rows, NULL values, non-play rows, a value seen
    # on two days, and a mixed-case play type.
    data = [
        (1, 1, 1, D(2025, 1, 1), "WAGER", 10, "slots", 0),
        (1, 1, 1, D(2025, 1, 1), "WAGER", 10, "slots", 0),
        (1, 1, 1, D(2025, 1, 1), "wager", 11, "slots", 0),
        (1, 1, 1, D(2025, 1, 1), "DEPOSIT", 12, "poker", 0),
        (1, 1, 1, D(2025, 1, 2), "SESSION", None, None, 1),
        (1, 1, 1, D(2025, 1, 9), "WINNING", 10, "poker", 8),
        (1, 1, 1, D(2025, 1, 9), "WAGER", 13, "poker", 8),
        (2, 1, 1, D(2025, 1, 3), "WAGER", 10, "slots", 0),
        (2, 1, 1, D(2025, 1, 3), None, 14, "slots", 0),
        (2, 1, 1, D(2025, 1, 4), "BONUS", None, None, 1),
    ]
    cols = "playerid customerid clientid day type objgameid objprod playerseniority".split()
    return spark.createDataFrame(data, cols), pd.DataFrame(data, columns=cols)


def _brute(pdf, col, max_sen=None):
    play = pdf[pdf["type"].str.upper().isin(["WAGER", "WINNING", "SESSION"]) & pdf[col].notna()]
    if max_sen is not None:
        play = play[play["playerseniority"] <= max_sen]
    daily = play.groupby(["playerid", "day"])[col].nunique().to_dict()
    first = play.groupby(["playerid", col])["day"].min().reset_index()
    new = first.groupby(["playerid", "day"]).size().to_dict()
    return daily, new


def test_daily_and_first_seen_counts_match_brute_force(spark):
    df, pdf = _rows(spark)
    comps = [Component("G", "objgameid"), Component("G", "objgameid", ("fd7",)), Component("G", "objprod")]
    out = daily_components(df, comps, new_values={"new_game": "objgameid", "new_prod": "objprod"})
    got = {(r["playerid"], r["day"]): r for r in out.collect()}
    keys = set(zip(pdf["playerid"], pdf["day"]))
    assert set(got) == keys
    g_all, n_game = _brute(pdf, "objgameid")
    g_fd7, _ = _brute(pdf, "objgameid", 7)
    p_all, n_prod = _brute(pdf, "objprod")
    for k, r in got.items():
        assert r["G__objgameid"] == g_all.get(k, 0), k
        assert r["G__objgameid__fd7"] == g_fd7.get(k, 0), k
        assert r["G__objprod"] == p_all.get(k, 0), k
        assert r["new_game"] == n_game.get(k, 0), k
        assert r["new_prod"] == n_prod.get(k, 0), k


def test_row_filter_limits_first_seen(spark):
    df, pdf = _rows(spark)
    rf = F.col("objgameid") != 10
    out = daily_components(df, [], row_filter=rf, new_values={"new_game": "objgameid"})
    got = {(r["playerid"], r["day"]): r["new_game"] for r in out.collect()}
    _, want = _brute(pdf[pdf["objgameid"] != 10], "objgameid")
    assert {k: v for k, v in got.items() if v} == want
