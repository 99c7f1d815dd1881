"""Aggregations with about as many groups as rows get more tasks as their input
grows, so that no task's memory grows with the table."""

import datetime as dt
from decimal import Decimal

import pytest

from playerlens.operators import spread
from playerlens.operators.dedupe import distinct_with_copies
from playerlens.operators.prepare import play_gaps
from playerlens.plans.cubes import revenue_cube
from playerlens.plans.reports import daily_action_quality
from playerlens.plans.timeseries import player_timeseries

SCHEMA = (
    "playerid long, customerid long, clientid long, day date, type string, wherechannel string, objgameid long, objprod string,"
    " gametype string, magnvalconv decimal(18,2), magnwinconv decimal(18,2), playerseniority int, playerd2play int,"
    " playerd2playgame int, playerd2playgametype int"
)
CATALOG = "gameid long, game_name string, gametype string, prod string"

JOBS = {
    "copies": distinct_with_copies,
    "quality": lambda a: daily_action_quality(a, a.sparkSession.createDataFrame([], CATALOG)),
    "gaps": play_gaps,
    "cube": revenue_cube,
    "breadth": lambda a: player_timeseries(a, features=["ngame_hist", "nprod_hist"]),
    "per_distinct": lambda a: player_timeseries(a, features=["wagConvHist_byGameId"]),
}


@pytest.fixture(scope="module")
def actions(spark, tmp_path_factory):
    # Made-up actions: 40 players, each with a game on ten days.
    rows = [
        (p, 1, 101, dt.date(2025, 3, d), "WAGER", "Mobile", d % 3, "casino", "T1", Decimal(5), Decimal(1), d, None, None, None)
        for p in range(40) for d in range(1, 11)
    ]
    path = str(tmp_path_factory.mktemp("actions") / "daily_action.parquet")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("job", JOBS)
def test_tasks_follow_the_size_of_the_input(actions, monkeypatch, capsys, job):
    monkeypatch.setattr(spread, "TASK_BYTES", spread.input_bytes(actions) // 50)
    JOBS[job](actions).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan and any(f", {n})" in plan for n in range(50, 54))


def test_every_shuffle_of_amounts_per_distinct_game_follows_the_input(actions, capsys):
    JOBS["per_distinct"](actions).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_rows_from_no_file_are_left_to_spark(spark):
    rows = spark.createDataFrame([(1, 2), (1, 2), (3, 4)], "a long, b long")
    assert spread.input_bytes(rows) == 0
    assert sorted(map(tuple, distinct_with_copies(rows).collect())) == [(1, 2, 2), (3, 4, 1)]
