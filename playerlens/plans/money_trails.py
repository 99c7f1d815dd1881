"""What players do with money that comes in: turnover of deposits, response to
bonuses, and deposits that soon leave again. All read clean events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.functions.columns import is_play
from playerlens.operators.timeline import carried, in_parts, running_sums
from playerlens.semantics import DEFAULT, KEY, Semantics

MONEY = "decimal(28,2)"


def _is(kind: str) -> Column:
    return F.coalesce(F.upper("type") == kind, F.lit(False))


def _played(column: str | Column) -> Column:
    return F.when(F.col("play"), F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(0)))


def _with_play(clean: DataFrame, semantics: Semantics) -> DataFrame:
    return clean.withColumn("play", F.coalesce(is_play("type", semantics), F.lit(False)))


def deposit_turnover(clean: DataFrame, semantics: Semantics = DEFAULT) -> DataFrame:
    """One row per deposit with the play that follows it until the next one.

    Play belongs to the player's latest deposit at or before it; of deposits at
    the same time, to the one with the greatest event id."""
    rows = _with_play(clean, semantics).where(F.col("play") | _is("DEPOSIT"))
    rows = in_parts(rows.select(*KEY, "event_id", "event_ts", "amount", "win", "play"), "event_ts")
    # At the same time a deposit comes before play.
    rows = carried(rows, ["event_ts", "play", "event_id"], F.when(~F.col("play"), F.col("event_id")), "deposit")
    play = (
        rows.where("play AND deposit IS NOT NULL")
        .groupBy("deposit")
        .agg(
            F.count(F.lit(1)).alias("n_play"), F.sum("amount").alias("wagered"), F.sum("win").alias("won"),
            F.min("event_ts").alias("first_play_ts"),
        )
    )
    deposits = clean.where(_is("DEPOSIT")).select(*KEY, "event_id", F.col("event_ts").alias("deposit_ts"), F.col("amount").alias("deposited"))
    return deposits.join(play, F.col("event_id") == F.col("deposit"), "left").select(
        *deposits.columns, F.coalesce("n_play", F.lit(0)).cast("bigint").alias("n_play"),
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("wagered", "won")], "first_play_ts",
    )


def bonus_response(clean: DataFrame, hours: int = 168, semantics: Semantics = DEFAULT) -> DataFrame:
    """One row per bonus: stakes and revenue in the ``hours`` before and after.

    Periods overlap, so events aren't joined with them. The edges of every
    period are put among the events and take the totals up to there; a
    period's total is the difference of its two edges."""
    events = _with_play(clean, semantics).where(F.col("play") | _is("BONUS"))
    amount, win = (F.coalesce(c, F.lit(0)) for c in ("amount", "win"))
    values = {
        "wagered": _played("amount").cast(MONEY), "ggr": _played(amount - win).cast(MONEY), "bonuses": _is("BONUS").cast("bigint"),
    }
    totals = events.select(
        *KEY, F.col("event_ts").alias("at"), F.lit(1).alias("side"), *[v.alias(n) for n, v in values.items()],
        *[F.lit(None).cast(t).alias(c) for c, t in (("event_id", "bigint"), ("edge", "string"), ("bonus_ts", "timestamp"))],
    )
    # An edge before (side 0) or after (2) the events of its very moment.
    span = F.make_interval(hours=F.lit(hours))
    edges = [
        ("before_from", F.col("event_ts") - span, 0), ("before_to", F.col("event_ts"), 0),
        ("after_from", F.col("event_ts"), 2), ("after_to", F.col("event_ts") + span, 2),
    ]
    structs = [F.struct(F.lit(n).alias("edge"), at.alias("at"), F.lit(side).alias("side")) for n, at, side in edges]
    marks = clean.where(_is("BONUS")).select(*KEY, "event_id", F.col("event_ts").alias("bonus_ts"), F.inline(F.array(*structs)))
    found = running_sums(in_parts(totals.unionByName(marks, allowMissingColumns=True), "at"), ["at", "side", "event_id", "edge"], list(values))

    def between(value: str, period: str) -> Column:
        at = lambda edge: F.max(F.when(F.col("edge") == f"{period}_{edge}", F.col(value)))
        return at("to") - at("from")

    return found.where("edge IS NOT NULL").groupBy(*KEY, "event_id", "bonus_ts").agg(
        *[between(v, p).cast(MONEY).alias(f"{v}_{p}") for v in ("wagered", "ggr") for p in ("before", "after")],
        between("bonuses", "after").cast("bigint").alias("other_bonuses"),
    )


def rapid_cashouts(clean: DataFrame, hours: int = 168, semantics: Semantics = DEFAULT) -> DataFrame:
    """Deposits followed by play and then a withdrawal within ``hours``.

    Each step is strictly later than the one before: the next play after the
    deposit, and the next withdrawal after that play. ``wagered`` is what is
    staked between deposit and withdrawal."""
    rows = _with_play(clean, semantics).where(F.col("play") | _is("DEPOSIT") | _is("WITHDRAWAL"))
    # Backwards in time, of rows of one moment a deposit is met first and a
    # withdrawal last, so neither sees play of its own moment.
    step = F.when(F.col("play"), 1).when(_is("DEPOSIT"), 2).otherwise(0)
    rows = rows.select(*KEY, "event_id", "event_ts", "amount", step.alias("step"), _played("amount").cast(MONEY).alias("staked"))
    order = ["event_ts", "step", "event_id"]
    rows = running_sums(in_parts(rows, "event_ts"), order, ["staked"])
    withdrawal = F.struct(F.col("event_id").alias("id"), F.col("event_ts").alias("ts"), "amount", "staked")
    rows = carried(rows, order, F.when(F.col("step") == 0, withdrawal), "next_out", backwards=True)
    # What follows a play; a struct, as play without a later withdrawal counts too.
    rows = carried(rows, order, F.when(F.col("step") == 1, F.struct("next_out")), "next_play", backwards=True)
    out = F.col("next_play.next_out")
    return rows.where((F.col("step") == 2) & (out["ts"] <= F.col("event_ts") + F.make_interval(hours=F.lit(hours)))).select(
        *KEY, "event_id", F.col("event_ts").alias("deposit_ts"), F.col("amount").alias("deposited"),
        out["id"].alias("withdrawal_id"), out["ts"].alias("withdrawal_ts"), out["amount"].alias("withdrawn"),
        (out["staked"] - F.col("staked")).cast(MONEY).alias("wagered"),
    )
