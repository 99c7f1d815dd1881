"""Segments are a fixed point; churn scores cover every player and separate them."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from playerlens.plans import data_jobs
from playerlens.plans.models import SEGMENT_FEATURES, churn_model, segment_features
from playerlens.semantics import KEY
from playerlens.sources.tables import Tables
from table_compare import data_dir

ACTIONS = (
    "playerid long, customerid long, clientid long, day date, type string, wherechannel string, objgameid long, objprod string,"
    " gametype string, magnvalconv decimal(18,2), magnwinconv decimal(18,2), playerseniority int, playerd2play int,"
    " playerd2playgame int, playerd2playgametype int"
)


def test_segments_are_a_fixed_point(spark):
    folder = data_dir("sf0.01")
    features = segment_features(Tables(spark, folder).actions)
    rows = features.join(data_jobs.player_segments(spark, folder), list(KEY)).toPandas()
    centers = rows.groupby("segment")[list(SEGMENT_FEATURES)].mean()
    far = ((rows[list(SEGMENT_FEATURES)].to_numpy()[:, None, :] - centers.to_numpy()[None]) ** 2).sum(2)
    own = far[range(len(rows)), rows["segment"].map(centers.index.get_loc)]
    assert len(centers) == 8 and (own <= far.min(1) + 1e-9).all()


def test_churn_scores_every_player(spark):
    folder = data_dir("sf0.01")
    scored = data_jobs.churn_model(spark, folder)
    assert scored.count() == Tables(spark, folder).actions.select(*KEY).distinct().count()
    held = scored.where(F.col("holdout")).toPandas()
    place = held["churn_score"].rank()
    yes, no = held["churned"].eq(1).sum(), held["churned"].eq(0).sum()
    assert (place[held["churned"] == 1].sum() - yes * (yes + 1) / 2) / (yes * no) > 0.85


def test_churn_kpis_are_computed_once(spark, tmp_path):
    # Made-up actions: every second of 40 players still plays after the cutoff.
    rows = [
        (p, 1, 101, dt.date(2025, 5 + late, 3), "WAGER", "Mobile", p % 3, "casino", "T1", Decimal(p), Decimal(1), 31 * late, None, None, None)
        for p in range(40) for late in range(1 + p % 2)
    ]
    spark.createDataFrame(rows, ACTIONS).write.parquet(f"{tmp_path}/daily_action.parquet")
    scored = churn_model(spark.read.parquet(f"{tmp_path}/daily_action.parquet"), dt.date(2025, 5, 20))
    read = scored.inputFiles()
    assert read and not [f for f in read if "daily_action" in f]
    assert scored.count() == 40 and scored.where("churned = 1").count() == 20
