"""Models over catalog KPIs: behavioural segments, churn and future revenue.

Features come from the profile and time-series builders, so a model sees the
same definitions as the reports. Training and scoring run on Spark ML over
the whole population; only model parameters (a few centroids or
coefficients) ever reach the driver. Train/test splits are by a hash of the
player key, so one player's rows never land on both sides.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.columns import to_date_lit
from playerlens.llm.tables import written
from playerlens.plans.profile import player_profile
from playerlens.plans.timeseries import player_timeseries
from playerlens.semantics import DEFAULT, KEY, Semantics


def holdout_flag(fraction: float = 0.2, seed: int = 7) -> Column:
    """True for players in the held-out share, by a seeded hash of the key."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY]), F.lit(1000))
    return h < F.lit(int(round(fraction * 1000)))


# ---------------------------------------------------------------- segments

SEGMENT_FEATURES = ("f_wager", "f_days", "f_retention", "f_mobile")


def segment_features(actions: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Per player with play: log lifetime wager, play days, retention and
    mobile share of wager, standardized to mean 0 and variance 1."""
    prof = player_profile(
        actions, features=["wagConv_hist", "nday_hist", "retRatio_hist", "wagConvMobRatio_hist"], semantics=semantics
    ).where(F.col("nday_hist") > 0)
    raw = prof.select(
        *KEY,
        F.log1p(F.greatest(F.col("wagConv_hist").cast("double"), F.lit(0.0))).alias("f_wager"),
        F.col("nday_hist").cast("double").alias("f_days"),
        F.col("retRatio_hist").cast("double").alias("f_retention"),
        F.col("wagConvMobRatio_hist").cast("double").alias("f_mobile"),
    )
    # Eight scalars: the population mean and standard deviation per feature.
    stats = raw.agg(
        *[F.avg(c).alias(f"m_{c}") for c in SEGMENT_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in SEGMENT_FEATURES],
    ).first()
    cols = []
    for c in SEGMENT_FEATURES:
        m, s = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        cols.append(((F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)).alias(c))
    return raw.select(*KEY, *cols)


def _nearest(centers: list[list[float]]) -> tuple[Column, Column]:
    """(segment, distance) of the nearest center; ties go to the lower index."""
    d2 = F.array(
        *[
            sum((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(SEGMENT_FEATURES, center))
            for center in centers
        ]
    )
    best = F.array_min(d2)
    # array_position finds the first minimum, which is the lower segment on ties.
    return (F.array_position(d2, best) - 1).cast("int"), F.sqrt(best)


def player_segments(actions: DataFrame, k: int = 8, seed: int = 11, max_rounds: int = 100) -> DataFrame:
    """K-means segments of players over standardized lifetime KPIs.

    Spark ML's k-means|| seeds and fits the centroids; Lloyd rounds then run
    until the assignment no longer changes, so the result is a fixed point:
    every centroid is its members' mean and every player sits with its
    nearest centroid (ties to the lower segment). An empty segment is
    re-seeded with the player farthest from its centroid.
    """
    feats = segment_features(actions).cache()
    vec = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(list(centers[-1]))
    for _ in range(max_rounds):
        seg, dist = _nearest(centers)
        assigned = feats.select(*SEGMENT_FEATURES, seg.alias("segment"), dist.alias("distance"))
        means = {
            r["segment"]: [r[c] for c in SEGMENT_FEATURES]
            for r in assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).collect()
        }
        new_centers = []
        for i in range(k):
            if i in means:
                new_centers.append([float(v) for v in means[i]])
            else:
                far = assigned.orderBy(F.col("distance").desc()).select(*SEGMENT_FEATURES).first()
                new_centers.append([float(far[c]) for c in SEGMENT_FEATURES])
        moved = feats.where(_nearest(new_centers)[0] != seg).limit(1).count()
        centers = new_centers
        if not moved and len(means) == k:
            break
    else:
        raise RuntimeError(f"players still change segment after {max_rounds} rounds")
    seg, dist = _nearest(centers)
    out = feats.select(*KEY, seg.cast("int").alias("segment"), dist.cast("double").alias("distance"))
    return out


# ---------------------------------------------------------------- churn

CHURN_FEATURES = (
    "playerseniority", "retRatio_hist", "retRatio_df07", "retRatio_df30", "retRatio_d07", "retRatio_d30",
    "wagConv_hist", "winConv_hist", "wagConv_df07", "wagConv_d07", "wagConv_d30", "wagConv_d07to30",
    "wagConvMobRatio_hist", "wagConvHist_byActDay", "avgDayWagConvHist_byGameId", "nday_hist", "nday_df30",
    "ngame_hist", "d2Play_hist", "d2PlayGame_hist",
)


def churn_model(actions: DataFrame, cutoff, semantics: Semantics = DEFAULT) -> DataFrame:
    """Score every player for churn.

    Features are profile KPIs computed only from rows before the cutoff (as of
    the day before it), 0 for players without play before it; the label is the catalog's churn flag: no play on or
    after the cutoff. A logistic regression is trained on the players outside
    the hold-out share and scores everyone. Output: key, label, score,
    predicted label and the hold-out flag.
    """
    cut = to_date_lit(cutoff)
    as_of = (_dt.date.fromisoformat(str(cutoff)) if not isinstance(cutoff, _dt.date) else cutoff) - _dt.timedelta(days=1)
    feats = player_profile(
        actions, features=list(CHURN_FEATURES), pre_filter=F.col("day") < cut, as_of=as_of, semantics=semantics
    ).where(F.col("nday_hist") > 0)
    labels = player_profile(actions, features=["churned"], churn_cutoff=cutoff, semantics=semantics)
    data = (
        labels.join(feats, list(KEY), "left")
        .select(
            *KEY,
            *[F.col(c).cast("double").alias(c) for c in CHURN_FEATURES],
            F.col("churned").cast("double"),
            F.col("nday_hist").isNotNull().alias("played"),
        )
        .fillna(0.0)
        .withColumn("holdout", holdout_flag())
    )
    # Scaling, fitting and scoring each read the features: the KPIs are computed once.
    data = written(data, "churn_features")
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100, regParam=0.01),
        ]
    )
    model = pipe.fit(data.where(F.col("played") & ~F.col("holdout")))
    scored = model.transform(data)
    return scored.select(
        *KEY,
        F.col("churned").cast("int").alias("churned"),
        vector_to_array("probability")[1].alias("churn_score"),
        F.col("prediction").cast("int").alias("churn_predicted"),
        "holdout",
    )


# ---------------------------------------------------------------- revenue forecast

FORECAST_FEATURES = (
    "playerseniority", "retRatio_hist", "retRatio_d07", "retRatio_d30", "wagConv_hist", "winConv_hist",
    "wagConv_d0", "wagConv_d07", "wagConv_d30", "winConv_d07", "winConv_d30", "wagConvHist_byActDay",
    "nday_hist", "ngame_hist", "d2Play_hist", "ggr_to_today",
)


def ggr_forecast(actions: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Predict each player-day's revenue still to come from running KPIs.

    Features are non-label time-series KPIs (they read no later rows); the
    target is ``ggr_after_today`` with NULL read as 0. Revenue is heavy-tailed
    and of either sign (a few accounts dominate), so the trees are fitted to
    sign(y) * log(1 + |y|) and predictions are mapped back; this keeps a few
    extreme accounts from dragging every leaf. Gradient-boosted trees are
    trained on players outside the hold-out share and score every row.
    """
    ts = player_timeseries(actions, features=[*FORECAST_FEATURES, "ggr_after_today"], semantics=semantics)
    data = (
        ts.select(
            *KEY,
            "day",
            *[F.col(c).cast("double").alias(c) for c in FORECAST_FEATURES],
            F.coalesce(F.col("ggr_after_today").cast("double"), F.lit(0.0)).alias("target"),
        )
        .fillna(0.0)
        .withColumn("t_target", F.signum("target") * F.log1p(F.abs("target")))
        .withColumn("holdout", holdout_flag())
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="t_target", maxIter=30, maxDepth=4, seed=5),
        ]
    )
    model = pipe.fit(data.where(~F.col("holdout")))
    return model.transform(data).select(
        *KEY,
        "day",
        F.col("target").cast("decimal(28,2)").alias("ggr_after_today"),
        (F.signum("prediction") * F.expm1(F.abs("prediction"))).cast("double").alias("ggr_forecast"),
        "holdout",
    )
