"""Operational reports over the action facts, snapshot and game catalog.

All are single-pass aggregations (partial aggregation before each exchange).
Distinct player counts are planned by Spark as a two-level aggregate over
(group, player), which splits hot groups by player instead of collecting
player sets. Joins with the game catalog are left to adaptive execution, which
broadcasts the catalog when its measured size is under the broadcast
threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.columns import is_play, to_date_lit
from playerlens.operators.dedupe import distinct_with_copies
from playerlens.semantics import DEFAULT, KEY, Semantics

# Action types the source system defines; anything else is unknown.
KNOWN_TYPES = ("WAGER", "WINNING", "SESSION", "DEPOSIT", "WITHDRAWAL", "BONUS", "ADJUSTMENT")
# Channel spellings the source system defines.
CANONICAL_CHANNELS = ("Mobile", "Internet", "Retail")


def _money(x) -> F.Column:
    return F.sum(F.coalesce(x, F.lit(0))).cast("decimal(28,2)")


def client_daily_ggr(actions: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Per brand and day with play: active players, wagered, won and revenue."""
    play = actions.where(is_play("type", semantics))
    agg = play.groupBy("clientid", "day").agg(
        F.count_distinct("playerid", "customerid").alias("active_players"),
        _money(F.col("magnvalconv")).alias("wagered"),
        _money(F.col("magnwinconv")).alias("won"),
    )
    return agg.select(
        "clientid",
        "day",
        F.col("active_players").cast("bigint").alias("active_players"),
        "wagered",
        "won",
        (F.col("wagered") - F.col("won")).cast("decimal(28,2)").alias("ggr"),
    )


def game_report(actions: DataFrame, game_catalog: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Per game on play rows: players, rows and amount wagered, with catalog
    attributes; games missing from the catalog keep NULL attributes."""
    play = actions.where(is_play("type", semantics) & F.col("objgameid").isNotNull())
    per_game = play.groupBy("objgameid").agg(
        F.count_distinct(*KEY).alias("players"),
        F.count(F.lit(1)).alias("play_rows"),
        _money(F.col("magnvalconv")).alias("wagered"),
    )
    cat = game_catalog.select(F.col("gameid").alias("objgameid"), "game_name", "gametype", "prod")
    return per_game.join(cat, "objgameid", "left").select(
        "objgameid",
        "game_name",
        "gametype",
        "prod",
        F.col("players").cast("bigint").alias("players"),
        F.col("play_rows").cast("bigint").alias("play_rows"),
        "wagered",
    )


def snapshot_reconcile(
    snapshot: DataFrame, actions: DataFrame, as_of, semantics: Semantics = DEFAULT
) -> DataFrame:
    """Lifetime wager in the snapshot against the same total from actions up
    to ``as_of``, with players present in only one source flagged."""
    # Every snapshot player appears, with 0 when it has no play rows.
    snap = snapshot.groupBy(*KEY).agg(
        F.sum(
            F.when(is_play("type", semantics), F.coalesce(F.col("waghistconv"), F.lit(0))).otherwise(F.lit(0))
        )
        .cast("decimal(38,2)")
        .alias("snapshot_wag")
    )
    acts = actions.groupBy(*KEY).agg(
        F.sum(
            F.when(
                is_play("type", semantics) & (F.col("day") <= to_date_lit(as_of)),
                F.coalesce(F.col("magnvalconv"), F.lit(0)),
            ).otherwise(F.lit(0))
        )
        .cast("decimal(28,2)")
        .alias("action_wag")
    )
    both = snap.withColumn("_s", F.lit(True)).join(acts.withColumn("_a", F.lit(True)), list(KEY), "full_outer")
    status = (
        F.when(F.col("_s") & F.col("_a"), F.lit("both"))
        .when(F.col("_s"), F.lit("snapshot_only"))
        .otherwise(F.lit("actions_only"))
    )
    return both.select(
        *KEY,
        "snapshot_wag",
        "action_wag",
        (F.col("snapshot_wag") - F.col("action_wag")).cast("decimal(38,2)").alias("diff"),
        status.alias("status"),
    )


def daily_action_quality(actions: DataFrame, game_catalog: DataFrame) -> DataFrame:
    """Per day data-quality counts: rows, repeated rows, NULL amounts,
    unknown types, non-canonical channels and games missing from the catalog."""
    groups = distinct_with_copies(actions, "_n")
    known_games = game_catalog.select(F.col("gameid").alias("_known")).distinct()
    groups = groups.join(known_games, groups["objgameid"] == known_games["_known"], "left")
    n = F.col("_n")

    def count_if(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    t = F.upper(F.trim(F.col("type")))
    return groups.groupBy("day").agg(
        F.sum(n).cast("bigint").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        count_if(F.col("magnvalconv").isNull()).alias("null_wager"),
        count_if(F.col("magnwinconv").isNull()).alias("null_win"),
        count_if(t.isNull() | ~t.isin(list(KNOWN_TYPES))).alias("unknown_type"),
        count_if(F.col("wherechannel").isNull() | ~F.col("wherechannel").isin(list(CANONICAL_CHANNELS))).alias(
            "odd_channel"
        ),
        count_if(F.col("objgameid").isNotNull() & F.col("_known").isNull()).alias("orphan_game"),
    )


def retention_cohort_matrix(actions: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Share of each first-action-week cohort with play in each later week.

    Weeks start on Monday. The player-day rollup comes first, so the start
    window and the week table see at most one row per player and day.
    """
    days = actions.groupBy(*KEY, "day").agg(
        F.max(F.when(is_play("type", semantics), F.lit(1)).otherwise(F.lit(0))).alias("_play")
    )
    start = F.min("day").over(Window.partitionBy(*KEY))
    days = days.select(
        *KEY, "day", "_play", F.to_date(F.date_trunc("week", start)).alias("cohort_week")
    )
    weeks = days.groupBy(
        *KEY,
        "cohort_week",
        (F.datediff(F.to_date(F.date_trunc("week", F.col("day"))), F.col("cohort_week")) / 7)
        .cast("int")
        .alias("week_offset"),
    ).agg(F.max("_play").alias("_play"))
    counts = weeks.groupBy("cohort_week", "week_offset").agg(
        F.sum("_play").cast("bigint").alias("active"), F.count(F.lit(1)).alias("_players")
    )
    # Every player of a cohort has a row in its first week, so that week's count is its size.
    size = F.max(F.when(F.col("week_offset") == 0, F.col("_players"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).where(F.col("active") > 0).select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active",
        (F.col("active").cast("double") / F.col("cohort_size").cast("double")).alias("share"),
    )


def approx_distinct_games(actions: DataFrame, log_registers: int = 12, semantics: Semantics = DEFAULT) -> DataFrame:
    """Per player approximate distinct games on play rows, from sketches with a
    relative standard deviation of about 1.6 % at 12. A sketch of few games is a
    short list of them and grows to its full size only with hundreds."""
    play = actions.where(is_play("type", semantics))
    return play.groupBy(*KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("objgameid", log_registers)).cast("bigint").alias("ngame_approx")
    )


def approx_wager_quantiles(
    actions: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000, semantics: Semantics = DEFAULT
) -> DataFrame:
    """Per brand approximate quantiles of player lifetime wager.

    ``percentile_approx`` keeps a mergeable quantile summary per brand with
    rank error at most 1/accuracy of the brand's player count.
    """
    w = actions.groupBy(*KEY).agg(
        F.sum(
            F.when(is_play("type", semantics), F.coalesce(F.col("magnvalconv"), F.lit(0))).otherwise(F.lit(0))
        ).alias("w")
    )
    q = w.groupBy("clientid").agg(F.percentile_approx("w", list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select("clientid", *[F.col("_q")[i].cast("decimal(28,2)").alias(n) for i, n in enumerate(names)])


def sample_players(actions: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """All rows of a uniform random sample of players.

    Each player is kept independently with probability ``fraction`` by a
    seeded 64-bit hash of its key, so the decision needs no shuffle, is the
    same on every row of the player and is reproducible for a seed.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return actions.where(u < F.lit(float(fraction)))


def _month(day: str = "day") -> F.Column:
    return F.trunc(F.col(day), "month").alias("month")


def game_breadth_by_month(actions: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Distinct games and products played per player and calendar month, 0 for
    a month with other actions only.

    Games and products are stacked as rows and counted by hash aggregation, so
    no task holds the set of a busy player's games.
    """
    play = is_play("type", semantics)
    values = F.array(
        F.struct(F.lit("game").alias("kind"), F.when(play, F.col("objgameid").cast("string")).alias("value")),
        F.struct(F.lit("product").alias("kind"), F.when(play, F.col("objprod")).alias("value")),
    )
    distinct = actions.select(*KEY, _month(), F.inline(values)).distinct()

    def count(kind: str) -> F.Column:
        return F.count(F.when(F.col("kind") == kind, F.col("value")))

    return distinct.groupBy(*KEY, "month").agg(count("game").alias("ngame"), count("product").alias("nprod"))


def player_month_movement(actions: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """Per brand and month: players active, new, retained from the month
    before, returned after a break, and lapsed since the month before."""
    months = actions.where(is_play("type", semantics)).select(*KEY, _month()).distinct()
    history = Window.partitionBy(*KEY).orderBy("month")
    before, after = F.lag("month").over(history), F.lead("month").over(history)
    following = F.add_months("month", 1)
    steps = months.select(
        "clientid",
        "month",
        F.when(before.isNull(), "new").when(F.add_months(before, 1) == F.col("month"), "retained")
        .otherwise("returned").alias("step"),
        F.when(after.isNull() | (after > following), following).alias("lapse_month"),
    )
    events = steps.select(
        "clientid",
        F.inline(
            F.array(
                F.struct(F.col("month"), F.col("step")),
                F.struct(F.col("lapse_month").alias("month"), F.lit("lapsed").alias("step")),
            )
        ),
    ).where(F.col("month").isNotNull())

    def count(*names: str) -> F.Column:
        return F.count(F.when(F.col("step").isin(*names), F.lit(1)))

    counts = events.groupBy("clientid", "month").agg(
        count("new", "retained", "returned").alias("active"),
        count("new").alias("new_players"),
        count("retained").alias("retained"),
        count("returned").alias("returned"),
        count("lapsed").alias("lapsed"),
    )
    # Nobody has lapsed yet in the month after the last one with play.
    return counts.where(F.col("month") <= months.agg(F.max("month")).scalar())
