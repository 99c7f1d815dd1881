"""Profiles published after each delivery, and the index of event ids."""

import datetime as dt
import re
import threading

import pytest
from pyspark.sql import functions as F

from playerlens.operators import events, partitions
from playerlens.operators.event_index import index_path, indexed_places
from playerlens.operators.events import read_clean
from playerlens.operators.snapshot import build_snapshot
from playerlens.plans import event_jobs
from playerlens.plans.dated_profiles import profile_as_of
from playerlens.plans.event_jobs import actions_from_events, merge_late_events, read_actions_table
from playerlens.plans.published import PublishedProfiles
from test_events import ev, frame


@pytest.fixture()
def feed(spark, tmp_path):
    """Applies deliveries of made-up events and publishes after each."""
    base = str(tmp_path)
    published = PublishedProfiles(spark, f"{base}/published")

    def apply(name, rows, as_of="2025-03-20"):
        merge_late_events(spark, frame(spark, rows), f"{base}/clean", f"{base}/bad", f"{base}/facts", name, also=published.record)
        due = published.due(as_of)
        facts = read_actions_table(spark, f"{base}/facts")
        published.publish(facts, as_of)
        # Equal to computing everything from the clean events.
        whole = actions_from_events(read_clean(spark, f"{base}/clean"))
        for got, expect in ((published.profile(), profile_as_of(whole, as_of)), (published.snapshot(), build_snapshot(whole, as_of))):
            assert sorted(map(str, got.select(*expect.columns).collect())) == sorted(map(str, expect.collect()))
        return due and {r["playerid"] for r in due.collect()}

    apply.base, apply.published = base, published
    return apply


def test_only_changed_players_are_computed_again(feed):
    first = [ev(i, 1 + i % 9, 10, player=i % 5) for i in range(1, 41)]
    assert feed("one", first) is None
    # A correction takes event 7 from player 2 to player 9 and to another day.
    assert feed("two", [ev(7, 12, 13, player=9), ev(50, 2, 13, player=3)]) == {2, 3, 9}
    assert feed("again", [ev(7, 12, 13, player=9), ev(50, 2, 13, player=3)]) == {3, 9}


def test_a_later_day_is_due_for_players_within_its_horizons(feed):
    feed("one", [ev(1, 1, 10, player=1), ev(2, 9, 10, player=2), ev(3, 9, 10, player=3, typ="DEPOSIT")], "2025-03-09")
    assert feed("two", [ev(4, 11, 12, player=4)], "2025-04-05") == {1, 2, 3, 4}
    assert feed("three", [ev(5, 12, 13, player=4)], "2025-05-20") == {2, 3, 4}


def test_index_reads_only_the_buckets_of_the_ids(spark, feed):
    feed("one", [ev(i, 1 + i % 9, 10) for i in range(1, 200)])
    feed("two", [ev(7, 12, 13)])
    path = f"{feed.base}/clean"
    found = indexed_places(spark.createDataFrame([(7,), (9000,)], "event_id long"), path)
    assert {(r["event_id"], r["event_day"]) for r in found.collect()} == {(7, dt.date(2025, 3, 8)), (7, dt.date(2025, 3, 12))}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ (IN|=) ", plan)
    assert spark.read.parquet(index_path(path)).where(F.col("event_id") == 7).count() == 2


def test_days_that_are_read_anyway_are_not_looked_up(spark, feed, monkeypatch):
    feed("one", [ev(i, 1 + i % 3, 10) for i in range(1, 20)])
    monkeypatch.setattr(events, "indexed_places", lambda *_: pytest.fail("looked into the index"))
    # Made-up corrections: event 1 moves from day 2 to day 1, event 4 stays on day 2.
    feed("two", [ev(1, 1, 12), ev(4, 2, 12), ev(30, 3, 12)])
    index = spark.read.parquet(index_path(f"{feed.base}/clean")).where("event_id IN (1, 4, 30)")
    assert sorted((r["event_id"], r["event_day"].day) for r in index.collect()) == [(1, 1), (1, 2), (4, 2), (30, 3)]


def test_facts_and_further_tables_are_refreshed_at_the_same_time(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(event_jobs, "_refresh_facts", lambda *_: both.wait())
    clean, bad, facts = (f"{tmp_path}/{name}" for name in ("clean", "bad", "facts"))
    merge_late_events(spark, frame(spark, [ev(1, 1, 10)]), clean, bad, facts, "one", also=lambda _: both.wait())


def test_failed_facts_are_derived_anew_by_the_next_delivery(feed, monkeypatch):
    write = partitions.write_parts

    def failing(df, path, part):
        if path.endswith("facts"):
            # A made-up failure that loses the rows of all days it was to replace.
            write(df.where("playerid IS NULL"), path, part)
            raise OSError("made-up failure")
        write(df, path, part)

    def fails(name, rows):
        monkeypatch.setattr(partitions, "write_parts", failing)
        with pytest.raises(OSError):
            feed(name, rows)
        monkeypatch.setattr(partitions, "write_parts", write)

    fails("one", [ev(i, 1 + i % 3, 10, player=i % 4) for i in range(1, 13)])
    feed("two", [ev(20, 2, 11, player=1)])
    fails("three", [ev(21, 3, 11, player=2)])
    feed("four", [ev(22, 1, 11, player=3)])
