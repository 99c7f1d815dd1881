"""Profiles and snapshots published again and again from a changing feed.

A delivery changes few players, so the others keep the rows they had. Three
small tables make that possible:

* ``player_days``: one row per player and day, from which a profile follows
  without the actions; the days that an upsert touches are replaced;
* ``changes``: the players of every upsert, numbered in order;
* ``publications``: which changes each published version covers, and where it is.

Each version is written to a folder of its own and listed when it is complete,
so readers never see half a table and a failed run leaves the last one in place.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.functions.columns import to_date_lit
from playerlens.operators.events import DAY_COL, KEPT, OLD, ROLE
from playerlens.operators.partitions import replace_parts, table_exists
from playerlens.operators.snapshot import build_snapshot
from playerlens.operators.spread import few
from playerlens.plans.dated_profiles import event_days, profile_of_days, with_seniority
from playerlens.semantics import DEFAULT, KEY, Semantics
from playerlens.session import together

#: Longest horizon that ends on the day of a profile or snapshot.
LONGEST_HORIZON = 30


class PublishedProfiles:
    """Published versions below the folder ``base``. One job at a time may write."""

    def __init__(self, spark: SparkSession, base: str, semantics: Semantics = DEFAULT):
        self.spark, self.base, self.semantics = spark, base, semantics

    def _table(self, name: str) -> "DataFrame | None":
        path = f"{self.base}/{name}"
        return self.spark.read.parquet(path) if table_exists(self.spark, path) else None

    def record(self, rows: DataFrame) -> None:
        """Take over an upsert, given its staged rows. Doing so twice is harmless."""
        days = [r[0] for r in rows.select(DAY_COL).distinct().collect()]
        events = rows.where(F.col(ROLE) != OLD).drop(ROLE, DAY_COL)
        replace_parts(event_days(events, self.semantics), f"{self.base}/player_days", "day", days)
        changed = rows.where(F.col(ROLE) != KEPT).select(*KEY).distinct()
        changed.withColumn("number", F.lit(time.time_ns())).write.mode("append").parquet(f"{self.base}/changes")

    def latest(self) -> "dict | None":
        """The last complete version: number, as_of and path."""
        listed = self._table("publications")
        found = listed and listed.orderBy(F.desc("number"), F.desc("listed")).first()
        return found.asDict() if found else None

    def due(self, as_of: "str | dt.date") -> "DataFrame | None":
        """Players whose rows may differ from the last version: those changed
        since, and those with a day in the horizons of only one of both dates.
        None if there is no version yet."""
        last, days = self.latest(), self.player_days()
        if last is None:
            return None
        players = self._table("changes").where(F.col("number") > last["number"]).select(*KEY)
        new, old = to_date_lit(as_of), to_date_lit(last["as_of"])
        moved = (new != old) & (F.col("day") > F.date_sub(F.least(new, old), LONGEST_HORIZON)) & (F.col("day") <= F.greatest(new, old))
        return players.unionByName(days.where(moved).select(*KEY)).distinct()

    def player_days(self) -> DataFrame:
        return self._table("player_days").where(F.col("playerid").isNotNull())

    def publish(self, actions: DataFrame, as_of: "str | dt.date") -> None:
        """Publish profile and snapshot as of a day. ``actions`` are the facts
        after the recorded upserts."""
        last, due = self.latest(), self.due(as_of)
        number = self._table("changes").agg(F.max("number")).first()[0]
        path = f"{self.base}/versions/{uuid.uuid4().hex[:12]}"
        until = F.col("day") <= to_date_lit(as_of)
        days = self.player_days().where(until)
        if due is not None:
            due.write.parquet(f"{path}/due")
            due = few(self.spark.read.parquet(f"{path}/due"))
            days, actions = (t.join(due, list(KEY), "left_semi") for t in (days, actions))

        def write(name: str, fresh: DataFrame) -> None:
            if due is not None:
                kept = self.spark.read.parquet(f"{last['path']}/{name}").join(due, list(KEY), "left_anti")
                fresh = fresh.unionByName(kept)
            fresh.write.parquet(f"{path}/{name}")

        together(
            self.spark,
            lambda: write("profile", profile_of_days(with_seniority(days), as_of)),
            lambda: write("player_profile", build_snapshot(actions, as_of)),
        )
        row = (number, dt.date.fromisoformat(str(as_of)), path, time.time_ns())
        listed = self.spark.createDataFrame([row], "number long, as_of date, path string, listed long")
        listed.coalesce(1).write.mode("append").parquet(f"{self.base}/publications")

    def profile(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.latest()['path']}/profile")

    def snapshot(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.latest()['path']}/player_profile")
