"""Landing the event feed: quarantine, upsert rules, idempotency, action
facts, late merges and the continuous stream with a restart."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_compare import data_dir
from playerlens.operators.events import latest_per_event, read_clean, split_valid
from playerlens.plans.event_jobs import actions_from_events, ingest, merge_late_events, read_actions_table, write_actions
from playerlens.sources.events import EVENTS_SCHEMA, read_events
from playerlens.operators import events, partitions
from playerlens.streaming.feed import (
    FeedTables,
    brand_day_totals,
    brand_days,
    day_sessions,
    player_day_totals,
    player_running_kpis,
    process_batch,
    read_brand_day,
    read_play_sessions,
    read_player_day,
    read_players,
    start_feed_stream,
)


def ts(day, hour=12):
    return dt.datetime(2025, 3, day, hour, 0, 0)


def ev(eid, day, ingest_day, player=1, typ="WAGER", amount="10.00", win="1.00", game=5, detail="{}", hour=12):
    return (eid, ts(day, hour) if day else None, ts(ingest_day, 23), player, 1, 101, typ, "Mobile", game, "T1", "casino",
            None if amount is None else Decimal(amount), None if win is None else Decimal(win), detail)


# Made-up feed rows for the tests: a re-delivery, a correction landing later,
# a tie on ingest time broken by amount, a late event and invalid rows.
FIRST = [
    ev(1, 1, 1), ev(1, 1, 1),
    ev(2, 2, 2, amount="5.00"),
    ev(3, 3, 3, amount="7.00"), ev(3, 3, 3, amount="8.00"),
    ev(4, 5, 5, player=2, typ="DEPOSIT"),
    ev(5, None, 5), ev(6, 6, 5), ev(7, 5, 5, player=None),
]
SECOND = [
    ev(2, 2, 9, amount="50.00"),
    ev(8, 1, 9, player=2, typ="session", detail="{\"note\": \"späte Lieferung\"}"),
    ev(1, 1, 1),
]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="feed-", dir="/tmp")


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENTS_SCHEMA)


def test_quarantine_reasons(spark):
    _, bad = split_valid(frame(spark, FIRST))
    assert sorted((r.event_id, r.reason) for r in bad.collect()) == [
        (5, "event_ts_null"), (6, "event_ts_after_ingest_ts"), (7, "playerid_null")]


def test_winner_rule(spark):
    got = {r.event_id: r for r in latest_per_event(split_valid(frame(spark, FIRST + SECOND))[0]).collect()}
    assert sorted(got) == [1, 2, 3, 4, 8]
    assert got[2].amount == Decimal("50.00")
    assert got[3].amount == Decimal("8.00")


def test_upsert_is_idempotent_and_applies_corrections(spark, folder):
    clean, quarantine = f"{folder}/clean", f"{folder}/q"
    ingest(spark, frame(spark, FIRST), clean, quarantine, "a")
    ingest(spark, frame(spark, SECOND), clean, quarantine, "b")
    once = read_clean(spark, clean).collect()
    ingest(spark, frame(spark, SECOND), clean, quarantine, "b")
    ingest(spark, frame(spark, FIRST), clean, quarantine, "a")
    twice = read_clean(spark, clean).collect()
    assert sorted(once) == sorted(twice)
    assert {r.event_id: r.amount for r in twice}[2] == Decimal("50.00")
    assert spark.read.parquet(quarantine).count() == 3


def test_actions_from_events_derives_seniority_and_gaps(spark):
    clean = latest_per_event(split_valid(frame(spark, FIRST + SECOND))[0])
    rows = {r.event_id: r for r in actions_from_events(clean).collect()}
    assert rows[1].playerseniority == 0 and rows[3].playerseniority == 2
    assert rows[1].playerd2play is None and rows[2].playerd2play == 1 and rows[3].playerd2play == 1
    assert rows[3].playerd2playgame == 1
    # Player 2: a late SESSION on day 1 makes the DEPOSIT on day 5 four days senior.
    assert rows[8].playerseniority == 0 and rows[4].playerseniority == 4
    assert rows[4].playerd2play is None


def test_late_merge_equals_full_build(spark, folder):
    clean, quarantine, facts = f"{folder}/clean", f"{folder}/q", f"{folder}/facts"
    ingest(spark, frame(spark, FIRST), clean, quarantine, "a")
    write_actions(actions_from_events(read_clean(spark, clean)), facts)
    merge_late_events(spark, frame(spark, SECOND), clean, quarantine, facts, "b")
    merged = read_actions_table(spark, facts)
    full = actions_from_events(latest_per_event(split_valid(frame(spark, FIRST + SECOND))[0]))
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


# Made-up corrections: event 4 was the only one of its day and moves to another
# day and player, event 2 stops being play, event 3 changes player.
MOVED = [
    ev(4, 9, 10, player=3, typ="DEPOSIT"),
    ev(2, 2, 10, typ="DEPOSIT"),
    ev(3, 3, 10, player=2, amount="7.00"),
]


def assert_equal_rows(got, want):
    want = want.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_merge_follows_events_to_other_days_and_players(spark, folder):
    clean, quarantine, facts = f"{folder}/clean", f"{folder}/q", f"{folder}/facts"
    ingest(spark, frame(spark, FIRST), clean, quarantine, "a")
    write_actions(actions_from_events(read_clean(spark, clean)), facts)
    for _ in range(2):
        merge_late_events(spark, frame(spark, MOVED), clean, quarantine, facts, "b")
        full = latest_per_event(split_valid(frame(spark, FIRST + MOVED))[0])
        assert_equal_rows(read_clean(spark, clean), full)
        assert_equal_rows(read_actions_table(spark, facts), actions_from_events(full))


def test_corrections_join_and_split_play_sessions(spark, folder):
    tables = FeedTables(f"{folder}/tables", buckets=3)

    def at(eid, day, hour, minute, ingest_day=9, **other):
        row = list(ev(eid, day, ingest_day, **other))
        row[1] = dt.datetime(2025, 3, day, hour, minute)
        return tuple(row)

    def sessions():
        return [(r["session_start"].strftime("%d %H:%M"), r["session_end"].strftime("%d %H:%M"), r["n_events"]) for r in read_play_sessions(spark, tables).orderBy("session_start").collect()]

    # One session goes on past midnight; a deposit ends none.
    first = [at(1, 1, 23, 50), at(2, 2, 0, 20), at(3, 2, 0, 51), at(4, 2, 0, 30, typ="DEPOSIT"), at(5, 5, 10, 0), at(6, 5, 10, 50)]
    process_batch(spark, tables, frame(spark, first), 0)
    assert sessions() == [("01 23:50", "02 00:20", 2), ("02 00:51", "02 00:51", 1), ("05 10:00", "05 10:00", 1), ("05 10:50", "05 10:50", 1)]
    # A late event joins two sessions; a correction takes the middle out of one.
    process_batch(spark, tables, frame(spark, [at(7, 5, 10, 25, 10), at(2, 7, 0, 20, 10)]), 1)
    assert sessions() == [("01 23:50", "01 23:50", 1), ("02 00:51", "02 00:51", 1), ("05 10:00", "05 10:50", 3), ("07 00:20", "07 00:20", 1)]


@pytest.mark.parametrize("step", ["clean_events", "player_day", "brand_day", "players", "none"])
def test_feed_tables_follow_corrections_also_after_a_failure(spark, folder, step, monkeypatch):
    """A batch that fails while a table is written is finished by its replay."""
    tables = FeedTables(f"{folder}/tables", buckets=3)
    process_batch(spark, tables, frame(spark, FIRST), 0)
    write = partitions.write_parts

    def failing(df, path, part):
        if path.endswith(step):
            raise OSError("made-up failure")
        write(df, path, part)

    if step != "none":
        monkeypatch.setattr(partitions, "write_parts", failing)
        with pytest.raises(OSError):
            process_batch(spark, tables, frame(spark, MOVED), 1)
        monkeypatch.setattr(partitions, "write_parts", write)
    process_batch(spark, tables, frame(spark, MOVED), 1)
    full = latest_per_event(split_valid(frame(spark, FIRST + MOVED))[0])
    assert_equal_rows(read_clean(spark, tables.clean), full)
    days = player_day_totals(full)
    assert_equal_rows(read_player_day(spark, tables), days)
    assert_equal_rows(read_brand_day(spark, tables), brand_day_totals(full))
    assert_equal_rows(read_players(spark, tables), player_running_kpis(days))


def test_stream_survives_restart_and_matches_batch(spark, folder):
    landing = f"{folder}/landing"
    tables = FeedTables(f"{folder}/tables")
    frame(spark, FIRST).coalesce(1).write.mode("append").parquet(landing)
    start_feed_stream(spark, landing, tables).awaitTermination()
    frame(spark, SECOND).coalesce(1).write.mode("append").parquet(landing)
    start_feed_stream(spark, landing, tables).awaitTermination()
    batch = latest_per_event(split_valid(frame(spark, FIRST + SECOND))[0])
    streamed = read_clean(spark, tables.clean)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    players = {r.playerid: r for r in read_players(spark, tables).collect()}
    assert players[1].wagConv_hist == Decimal("68.00") and players[1].nday_hist == 3
    assert players[2].nday_hist == 1 and players[2].maxdate == dt.date(2025, 3, 1)


def test_stream_over_real_feed_matches_batch_ingest(spark, folder):
    feed = read_events(spark, f"{data_dir('sf0.001')}/action_events.parquet")
    month = F.date_format("ingest_ts", "yyyy-MM")
    months = sorted(r[0] for r in feed.select(month).distinct().collect())
    landing, tables = f"{folder}/landing", FeedTables(f"{folder}/tables")
    for i, m in enumerate(months):
        feed.where(month == m).coalesce(1).write.mode("append").parquet(landing)
        if i in (1, len(months) - 1):
            start_feed_stream(spark, landing, tables, max_files_per_trigger=2).awaitTermination()
    batch = latest_per_event(split_valid(feed)[0])
    streamed = read_clean(spark, tables.clean)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_upsert_shuffles_stored_events_once(spark, capsys):
    # Made-up versions: event 2 is corrected, an older version of event 3 comes
    # again, event 4 stays as it was and event 8 is new.
    stored = latest_per_event(split_valid(frame(spark, FIRST))[0])
    late = [ev(2, 2, 9, amount="50.00"), ev(3, 3, 3, amount="7.00"), ev(8, 1, 9, amount=None)]
    rows = events._merged(stored, frame(spark, late))
    got = sorted((r.event_id, r.role, r.amount) for r in rows.where("event_id > 1 AND amount IS NOT NULL").collect())
    assert got == [
        (2, "new", Decimal("50.00")), (2, "old", Decimal("5.00")),
        (3, "new", Decimal("8.00")), (3, "old", Decimal("8.00")), (4, "kept", Decimal("10.00")),
    ]
    assert [r.role for r in rows.where("event_id = 8").collect()] == ["new"]
    rows.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_brand_days_follow_from_player_days(spark):
    clean = latest_per_event(split_valid(frame(spark, FIRST + SECOND))[0])
    got = brand_days(player_day_totals(clean)).where("day = '2025-03-01'").collect()
    assert [(r.clientid, r.active_players, r.wagered, r.won, r.ggr) for r in got] == [
        (101, 2, Decimal("20.00"), Decimal("2.00"), Decimal("18.00"))]


def test_events_of_a_players_day_meet_once_for_sessions(spark, capsys):
    day_sessions(frame(spark, FIRST)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_versions_are_sorted_once(spark, capsys):
    latest_per_event(spark.createDataFrame([ev(1, 1, 1), ev(1, 1, 2)], EVENTS_SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert plan.count(" Sort [event_id") == 1 and plan.count("Exchange hashpartitioning(event_id") == 1
