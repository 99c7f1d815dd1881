"""Active players from stored summaries against exact counts, and events whose
JSON detail is faulty."""

import datetime as dt

import pytest

from playerlens.operators.details import field_report, with_fields
from playerlens.plans.cubes import daily_player_summaries, players_between
from playerlens.plans.data_jobs import brand_active_players
from table_compare import data_dir, duck

PLAY = "SELECT DISTINCT clientid, day, playerid, customerid FROM daily_action WHERE upper(type) IN ('WAGER', 'WINNING', 'SESSION')"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_players_are_close_to_exact_counts(spark, folder):
    got = {(r["clientid"], r["day"]): r for r in brand_active_players(spark, data_dir(folder)).collect()}
    played = duck(data_dir(folder)).execute(PLAY).fetchall()
    days = {}
    for client, day, *player in played:
        days.setdefault(client, {}).setdefault(day, set()).add(tuple(player))
    last = max(d for found in days.values() for d in found)
    assert set(got) == {(c, min(f) + dt.timedelta(i)) for c, f in days.items() for i in range((last - min(f)).days + 1)}
    for n in (1, 7, 30):
        close = 0
        for (client, day), row in got.items():
            exact = len(set().union(*(days[client].get(day - dt.timedelta(i), ()) for i in range(n))))
            value = row[f"players_{n}d"]
            assert (value == 0) == (exact == 0)
            close += abs(value - exact) <= max(1, 0.05 * exact)
        assert close >= 0.95 * len(got)


def test_any_range_of_days_is_answered_from_the_summaries(spark):
    rows = [(p, 1, 101, dt.date(2025, 3, d), "WAGER") for p in range(2000) for d in (1 + p % 5, 20)]
    actions = spark.createDataFrame(rows, "playerid long, customerid long, clientid long, day date, type string")
    summaries = daily_player_summaries(actions)
    assert players_between(summaries, "2025-03-01", "2025-03-03").first()["players"] == pytest.approx(1200, rel=0.05)
    assert players_between(summaries, "2025-03-01", "2025-03-31").first()["players"] == pytest.approx(2000, rel=0.05)
    assert players_between(summaries, "2025-04-01", "2025-04-02").count() == 0


def test_faulty_details_are_set_aside(spark):
    # Made-up details; most of them are broken on purpose.
    good = ['{"a":1}', ' {"a" : "x", "\\u0062":null, "c":{"a":1}} ', "{}", None]
    bad = ['{"a":1} x', '{"a":1}]', '{"a":1}}', '{"a":1},2', '{"a":1},"b":2', '{"a":1,"a":2}', '{"c":{"b":1,"b":2}}', "[1]", '"a"', "", "{'a':1}", '{"a":NaN}']
    rows = [(dt.datetime(2025, 3, i + 1), t) for i, t in enumerate([*good, *bad])]
    kept, aside = with_fields(spark.createDataFrame(rows, "ingest_ts timestamp, detail string"))
    assert {r["detail"] for r in kept.collect()} == set(good)
    assert {r["detail"]: r["reason"] for r in aside.collect()} == {t: "not_an_object" if t in ("[1]", '"a"') else "invalid_or_repeated_name" for t in bad}
    report = {(r["field"], r["json_type"]): (r["n_rows"], r["n_types"]) for r in field_report(kept).collect()}
    assert report == {("a", "number"): (1, 2), ("a", "string"): (1, 2), ("b", "null"): (1, 0), ("c", "object"): (1, 1)}
