"""Golden values on a 20-row hand fixture covering horizon boundaries, a
player who differs only by customer, a player who never plays, NULL amounts
and a nine-day streak."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playerlens import Cohort, LEGACY, player_profile, player_timeseries
from playerlens.sources.tables import ACTIONS_SCHEMA

A, B, C, D, E = (1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1)
GAMES = {1: "casino", 2: "casino", 3: "poker"}


def _row(p, day, typ, ch, game, wag, win, s, gap):
    d = dt.date(2024, *day)
    prod = GAMES.get(game)
    def money(v):
        return None if v is None else Decimal(v).quantize(Decimal("0.01"))

    return (*p, d, typ, ch, game, prod, prod, money(wag), money(win), s, gap, None, None)


ROWS = [
    _row(A, (1, 1), "WAGER", "Mobile", 1, 10, 4, 0, None),
    _row(A, (1, 1), "session", "Internet", 2, 20, 0, 0, None),
    _row(A, (1, 2), "WINNING", "Mobile", 1, 0, 15, 1, 1),
    _row(A, (1, 5), "DEPOSIT", "Mobile", None, 100, 0, 4, None),
    _row(A, (1, 8), "WAGER", "Retail", 3, 40, None, 7, 6),
    _row(A, (1, 15), "WAGER", "Mobile", 1, 50, 20, 14, 7),
    _row(A, (1, 31), "WAGER", None, 2, 60, 10, 30, 16),
    _row(A, (2, 10), "WAGER", "Internet", 1, 70, 100, 40, 10),
    _row(B, (1, 3), "WAGER", "Mobile", 1, 5, 1, 0, None),
    _row(C, (1, 10), "DEPOSIT", "Internet", None, 30, 0, 0, None),
    _row(D, (2, 1), "WAGER", "Mobile", 1, None, None, 0, None),
] + [_row(E, (2, 2 + i), "WAGER", "Internet", 1, 1, 0, i, None if i == 0 else 1) for i in range(9)]


@pytest.fixture(scope="module")
def actions(spark):
    return spark.createDataFrame(ROWS, ACTIONS_SCHEMA)


def _by_player(df, col):
    return {(r.playerid, r.customerid, r.clientid): r[col] for r in df.select("playerid", "customerid", "clientid", col).collect()}


EXPECTED = {
    "playerseniority": {A: 40, B: 0, C: None, D: 0, E: 8},
    "nday_hist": {A: 6, B: 1, C: 0, D: 1, E: 9},
    "retRatio_hist": {A: 6 / 41, B: 1.0, C: None, D: 1.0, E: 1.0},
    "retRatio_df07": {A: 3 / 7, B: 1 / 7, C: 0.0, D: 1 / 7, E: 8 / 7},
    "retRatio_d07": {A: 1 / 7, B: 0.0, C: 0.0, D: 0.0, E: 1.0},
    "wagConv_hist": {A: 250, B: 5, C: 0, D: 0, E: 9},
    "winConv_hist": {A: 149, B: 1, C: 0, D: 0, E: 0},
    "wagConv_df0": {A: 30, B: 5, C: 0, D: 0, E: 1},
    "wagConv_df07": {A: 70, B: 5, C: 0, D: 0, E: 8},
    "wagConv_df14": {A: 120, B: 5, C: 0, D: 0, E: 9},
    "wagConv_df30": {A: 180, B: 5, C: 0, D: 0, E: 9},
    "wagConv_df0to07": {A: 3 / 7, B: 1.0, C: 0.0, D: 0.0, E: 1 / 8},
    "wagConv_d07": {A: 70, B: 0, C: 0, D: 0, E: 7},
    "wagConv_d14": {A: 130, B: 0, C: 0, D: 0, E: 9},
    "wagConv_d30": {A: 180, B: 0, C: 0, D: 0, E: 9},
    "wagConvMob_hist": {A: 60, B: 5, C: 0, D: 0, E: 0},
    "wagConvHist_byActDay": {A: 250 / 6, B: 5.0, C: 0.0, D: 0.0, E: 1.0},
    "avgDayWagConvHist_byGameId": {A: 250 / 7, B: 5.0, C: 0.0, D: 0.0, E: 1.0},
    "wagConvHist_byGameId": {A: 250 / 3, B: 5.0, C: 0.0, D: 0.0, E: 9.0},
    "ngame_hist": {A: 3, B: 1, C: 0, D: 1, E: 1},
    "d2Play_df07": {A: 1.0, B: None, C: None, D: None, E: 1.0},
    "d2Play_hist": {A: 8.0, B: None, C: None, D: None, E: 1.0},
    "maxdate": {A: dt.date(2024, 2, 10), B: dt.date(2024, 1, 3), C: None, D: dt.date(2024, 2, 1), E: dt.date(2024, 2, 10)},
    "maxDiff": {A: -9, B: 29, C: None, D: 0, E: -9},
    "churned": {A: 0, B: 1, C: 0, D: 0, E: 0},
}


def _eq(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (dt.date,)):
        return a == b
    return abs(float(a) - float(b)) < 1e-9


@pytest.fixture(scope="module")
def profile(actions):
    names = [k for k in EXPECTED if k != "maxDiff"]
    return player_profile(actions, features=names, as_of="2024-02-10", churn_cutoff="2024-02-01").cache()


@pytest.mark.parametrize("kpi", list(EXPECTED))
def test_profile_golden(profile, kpi):
    got = _by_player(profile, kpi)
    for player, want in EXPECTED[kpi].items():
        assert _eq(got[player], want), (kpi, player, got[player], want)


def test_profile_has_every_player_of_any_type(profile):
    assert profile.count() == 5


LEGACY_EXPECTED = {
    "wagConv_df07": {A: 30, B: 5, C: 0, D: 0, E: 7},
    "winConv_hist": {A: 134, B: 1, C: 0, D: 0, E: 0},
    "wagConvMob_hist": {A: 100, B: 5, C: 0, D: 0, E: 0},
}


@pytest.mark.parametrize("kpi", list(LEGACY_EXPECTED))
def test_legacy_golden(actions, kpi):
    got = _by_player(player_profile(actions, features=[kpi], semantics=LEGACY), kpi)
    for player, want in LEGACY_EXPECTED[kpi].items():
        assert _eq(got[player], want), (kpi, player, got[player], want)


TS_A = [
    # day, d0, hist, d01, d07, d07 calendar, nday_hist, mob d07, ggr to today, ggr after today
    ((1, 1), 30, 30, 30, 30, 30, 1, 10, 26, 135),
    ((1, 2), 0, 30, 30, 30, 30, 2, 10, 11, 150),
    ((1, 5), 0, 30, 0, 30, 30, 2, 10, 111, 50),
    ((1, 8), 40, 70, 40, 70, 40, 3, 10, 111, 50),
    ((1, 15), 50, 120, 90, 120, 50, 4, 60, 141, 20),
    ((1, 31), 60, 180, 110, 180, 60, 5, 60, 191, -30),
    ((2, 10), 70, 250, 130, 250, 70, 6, 60, 161, None),
]


def test_timeseries_golden_player_a(actions):
    names = ["wagConv_d0", "wagConv_hist", "wagConv_d01", "wagConv_d07", "nday_hist", "wagConvMob_d07",
             "ggr_to_today", "ggr_after_today"]
    rows = player_timeseries(actions, features=names, sort=True).where("playerid = 1 AND customerid = 1").collect()
    cal = {
        r.day: r.wagConv_d07
        for r in player_timeseries(actions, features=["wagConv_d07"], trailing="calendar")
        .where("playerid = 1 AND customerid = 1")
        .collect()
    }
    assert len(rows) == len(TS_A)
    for r, (day, d0, hist, d01, d07, d07c, nday, mob7, ggr_to, ggr_after) in zip(rows, TS_A):
        assert r.day == dt.date(2024, *day)
        got = (r.wagConv_d0, r.wagConv_hist, r.wagConv_d01, r.wagConv_d07, cal[r.day], r.nday_hist,
               r.wagConvMob_d07, r.ggr_to_today, r.ggr_after_today)
        want = (d0, hist, d01, d07, d07c, nday, mob7, ggr_to, ggr_after)
        assert all(_eq(g, w) for g, w in zip(got, want)), (day, got, want)


def test_cohorts_partition_players(actions):
    inside = player_profile(actions, features=["nday_hist"], cohort=Cohort("2024-02-01", "2024-02-10"))
    outside = player_profile(actions, features=["nday_hist"], cohort=Cohort("2024-02-01", "2024-02-10", inverse=True))
    def keys(df):
        return {tuple(r) for r in df.select("playerid", "customerid", "clientid").collect()}

    assert keys(inside) == {A, D, E}
    assert keys(outside) == {B, C}


def test_any_day_cohort_keeps_whole_history(actions):
    ts = player_timeseries(actions, features=["wagConv_hist"], cohort=Cohort("2024-01-14", "2024-01-16", "any_day"))
    assert ts.count() == 7
    assert {r.playerid for r in ts.collect()} == {1}


def test_row_filter_after_cohort_drops_players_without_rows(actions):
    prof = player_profile(
        actions, features=["wagConv_hist"], cohort=Cohort("2024-02-01", "2024-02-10"), row_filter=F.col("objprod") == "poker"
    )
    assert [(r.playerid, float(r.wagConv_hist)) for r in prof.collect()] == [(1, 40.0)]
