"""Data-preparation and reporting jobs over a folder of tables.

Like :mod:`playerlens.plans.kpi_jobs`, each takes a session and the folder
holding the ``<name>.parquet`` tables. Jobs that produce tables write them
below the session's shared folder (``spark.checkpoint.dir``) and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.operators.cohorts import Cohort
from playerlens.operators.details import field_report, with_fields
from playerlens.operators.dedupe import distinct_with_copies
from playerlens.operators.prepare import play_gaps, seniority_by_day
from playerlens.operators.recent import distinct_in_last
from playerlens.operators.rollup import daily_helpers
from playerlens.operators.snapshot import build_snapshot
from playerlens.plans import changes, cubes, dated_profiles, models, money_trails, reports
from playerlens.plans.kpi_jobs import AS_OF, CHURN_CUTOFF
from playerlens.plans.profile import player_profile
from playerlens.plans.published import PublishedProfiles
from playerlens.session import run_folder
from playerlens.operators.events import latest_per_event, read_clean, split_valid
from playerlens.operators.partitions import gathered, write_parts
from playerlens.plans.event_jobs import (
    actions_from_events,
    ingest_folder,
    merge_late_events,
    read_actions_table,
    write_actions,
)
from playerlens.sources.events import read_events
from playerlens.sources.tables import Tables, registered_table, table_path


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def seniority_derive(spark, folder) -> DataFrame:
    """Seniority per active day from the first action day, beside the delivered value."""
    return seniority_by_day(_t(spark, folder).actions)


def play_gaps_derive(spark, folder) -> DataFrame:
    """Days between plays per player, game and game type, from play days alone."""
    return play_gaps(_t(spark, folder).actions)


def snapshot_build(spark, folder, out: "str | None" = None) -> DataFrame:
    """Write the snapshot as of the reporting day and return the written table."""
    snap = build_snapshot(_t(spark, folder).actions, AS_OF)
    path = out or f"{run_folder(spark, 'snapshot')}/player_profile"
    snap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedupe_daily_action(spark, folder, out: "str | None" = None) -> DataFrame:
    """Write the action facts without exact repeats, partitioned by day, each
    distinct row with its number of copies, and return the written table."""
    actions = _t(spark, folder).actions
    dedup = distinct_with_copies(actions)
    path = out or f"{run_folder(spark, 'dedupe')}/daily_action"
    write_parts(gathered(dedup, "day"), path, "day")
    return spark.read.parquet(path).select(*actions.columns, "copies")


def client_daily_ggr(spark, folder) -> DataFrame:
    return reports.client_daily_ggr(_t(spark, folder).actions)


def game_report(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return reports.game_report(t.actions, t.game_catalog)


def snapshot_reconcile(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return reports.snapshot_reconcile(t.snapshot, t.actions, AS_OF)


def daily_action_quality_report(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return reports.daily_action_quality(t.actions, t.game_catalog)


def retention_cohort_matrix(spark, folder) -> DataFrame:
    return reports.retention_cohort_matrix(_t(spark, folder).actions)


def approx_distinct_games(spark, folder) -> DataFrame:
    return reports.approx_distinct_games(_t(spark, folder).actions)


def approx_wager_quantiles(spark, folder) -> DataFrame:
    return reports.approx_wager_quantiles(_t(spark, folder).actions)


def sample_players(spark, folder) -> DataFrame:
    return reports.sample_players(_t(spark, folder).actions, 0.01)


def ingest_action_events(spark, folder, out: "str | None" = None) -> DataFrame:
    """Land the whole feed once (quarantine and upsert) and return the clean table."""
    paths = ingest_folder(spark, table_path(folder, "action_events"), out)
    return read_clean(spark, paths["clean"])


def build_daily_action(spark, folder, out: "str | None" = None) -> DataFrame:
    """Land the feed, derive action facts, write them partitioned by day and
    return the written table."""
    base = out or run_folder(spark, "actions")
    paths = ingest_folder(spark, table_path(folder, "action_events"), base)
    facts = f"{base}/daily_action"
    write_actions(actions_from_events(read_clean(spark, paths["clean"])), facts)
    return read_actions_table(spark, facts)


def player_segments(spark, folder) -> DataFrame:
    """Eight k-means behavioural segments over standardized lifetime KPIs."""
    return models.player_segments(_t(spark, folder).actions, k=8)


def churn_model(spark, folder) -> DataFrame:
    """Churn scores for every player active before the churn cutoff."""
    return models.churn_model(_t(spark, folder).actions, CHURN_CUTOFF)


def ggr_forecast(spark, folder) -> DataFrame:
    """Forecast of revenue still to come for every player-day."""
    return models.ggr_forecast(_t(spark, folder).actions)


def game_breadth_by_month(spark, folder) -> DataFrame:
    """Distinct games and products per player and month."""
    return reports.game_breadth_by_month(_t(spark, folder).actions)


def player_month_movement(spark, folder) -> DataFrame:
    """New, retained, returned and lapsed players per brand and month."""
    return reports.player_month_movement(_t(spark, folder).actions)


def day_rollup_helpers(spark, folder) -> DataFrame:
    """Player-day table of online actions, for players active in late May."""
    online = _t(spark, folder).actions.where(F.col("wherechannel") == "Internet")
    return daily_helpers(online, cohort=Cohort("2025-05-15", "2025-05-31", mode="any_day"))


def registered_tables_profile(spark, folder) -> DataFrame:
    """Profile over registered tables: the actions as a view without repeated
    rows and without spaces around the type, and the snapshot as it is."""
    t = _t(spark, folder)
    t.actions.withColumn("type", F.trim("type")).distinct().createOrReplaceTempView("cleaned_actions")
    t.snapshot.createOrReplaceTempView("current_snapshot")
    return player_profile(
        registered_table(spark, "cleaned_actions", "daily_action"),
        snapshot=registered_table(spark, "current_snapshot", "player_profile"),
        features=["wagConv_hist", "wagConv_df07", "nday_hist"],
    )


MONTH_ENDS = ("2025-01-31", "2025-02-28", "2025-03-31", "2025-04-30", "2025-05-31")


def month_end_profiles(spark, folder) -> DataFrame:
    """Profiles at each month end with the outcomes of the next 30 days."""
    return dated_profiles.month_end_profiles(_t(spark, folder).actions, MONTH_ENDS)


def nightly_profile_refresh(spark, folder, out: "str | None" = None) -> DataFrame:
    """Bring both deliveries of the feed into the clean events and action facts
    below ``out``. After each, publish the snapshot and the profile of the
    reporting day, computing only the players that the delivery changed, and
    return the profile.

    A run that failed or is repeated may be started again with the same
    ``out``."""
    base = out or run_folder(spark, "nightly")
    facts, published = f"{base}/daily_action", PublishedProfiles(spark, f"{base}/published")
    for name in ("action_events", "action_events_late"):
        delivery = read_events(spark, table_path(folder, name))
        merge_late_events(
            spark, delivery, f"{base}/clean_events", f"{base}/quarantine", facts, name, also=published.record
        )
        published.publish(read_actions_table(spark, facts), AS_OF)
    return published.profile()


def _clean_events(spark, folder) -> DataFrame:
    """The latest valid version of every event of the feed."""
    return latest_per_event(split_valid(read_events(spark, table_path(folder, "action_events")))[0])


def deposit_turnover(spark, folder) -> DataFrame:
    """Play after each deposit until the player's next one."""
    return money_trails.deposit_turnover(_clean_events(spark, folder))


def bonus_response(spark, folder) -> DataFrame:
    """Stakes and revenue in the week after each bonus beside the week before."""
    return money_trails.bonus_response(_clean_events(spark, folder))


def rapid_cashouts(spark, folder) -> DataFrame:
    """Deposits followed by play and a withdrawal within a week."""
    return money_trails.rapid_cashouts(_clean_events(spark, folder))


def revenue_cube(spark, folder) -> DataFrame:
    """Revenue and active players by brand, product, channel and week, with every subtotal."""
    return cubes.revenue_cube(_t(spark, folder).actions)


def brand_active_players(spark, folder, out: "str | None" = None) -> DataFrame:
    """Write a summary of the players per brand and day, and answer daily, weekly
    and monthly active players from these summaries alone."""
    path = out or f"{run_folder(spark, 'player_summaries')}/daily_players"
    cubes.daily_player_summaries(_t(spark, folder).actions).write.mode("overwrite").parquet(path)
    return cubes.active_players(spark.read.parquet(path))


def ts_breadth_recent(spark, folder) -> DataFrame:
    """Distinct games and products of the last 30 days per player and active day."""
    return distinct_in_last(_t(spark, folder).actions, {"ngame_d30": "objgameid", "nprod_d30": "objprod"})


def event_detail_fields(spark, folder, out: "str | None" = None) -> DataFrame:
    """Write the feed with its detail as typed fields, set faulty details aside,
    and report which fields there are."""
    base = out or run_folder(spark, "details")
    good, bad = with_fields(read_events(spark, table_path(folder, "action_events")))
    good.write.mode("overwrite").parquet(f"{base}/events")
    bad.write.mode("overwrite").parquet(f"{base}/faulty")
    return field_report(spark.read.parquet(f"{base}/events"))


def revenue_restatement(spark, folder) -> DataFrame:
    """Brand-day revenue before and after the late delivery, with each change explained."""
    before, later = (split_valid(read_events(spark, table_path(folder, t)))[0] for t in ("action_events", "action_events_late"))
    return changes.revenue_restatement(before, later)


def kpi_drift_report(spark, folder) -> DataFrame:
    """How far each profile KPI has moved since the month before."""
    kpis = ("wagConv_hist", "winConv_hist", "wagConv_d07", "wagConv_d30", "nday_hist", "retRatio_hist")
    return changes.kpi_drift(month_end_profiles(spark, folder), kpis, MONTH_ENDS)
