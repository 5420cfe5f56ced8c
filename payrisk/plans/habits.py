"""Transfers that depart from what their sender usually does, whatever its size.

A sender's habits are learned from its transfers up to a cutoff and stored:
how its amounts are spread, whom it paid, with which payment methods and at
what time of day. Later transfers are scored against the stored habits, so a
new day needs no second look at the history.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.facts import distinct_transfers, wall_time

#: Senders with fewer earlier transfers have no habits yet.
LEAST_TRANSFERS = 10
#: How much each side of a transfer counts.
WEIGHTS = {"amount": 0.4, "receiver": 0.35, "method": 0.15, "time": 0.1}
#: An amount is placed among so many of the sender's earlier ones.
AMOUNTS = 20


def _choices() -> dict[str, Column]:
    return {"receiver": F.col("receiver_account_id"), "method": F.col("payment_id"), "time": F.floor(F.hour("txn_time") / 3).cast("long")}


def learn_habits(t: DataFrame, cutoff: datetime, out: str) -> None:
    """Store the habits of every sender with enough transfers up to ``cutoff`` under ``out``.

    ``senders`` has the number of transfers and, from smallest to largest,
    evenly spaced amounts; ``choices`` how often a sender chose each receiver,
    method and three hours of the day.
    """
    earlier = distinct_transfers(t.where(F.col("txn_time") <= wall_time(cutoff)))
    spread = [k / AMOUNTS for k in range(AMOUNTS + 1)]
    earlier.groupBy("sender_account_id").agg(F.count("*").alias("transfers"), F.percentile_approx("amount", spread, 1000).alias("amounts")) \
        .where(F.col("transfers") >= LEAST_TRANSFERS).write.mode("overwrite").parquet(f"{out}/senders")
    chosen = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), c.alias("choice")) for side, c in _choices().items())))
    earlier.select("sender_account_id", chosen.alias("c")).groupBy("sender_account_id", "c.side", "c.choice").agg(F.count("*").alias("times")) \
        .write.mode("overwrite").parquet(f"{out}/choices")


def score_transfers(t: DataFrame, habits: str) -> DataFrame:
    """``(txn_id, sender_account_id, score)`` for the timed transfers of senders whose habits are stored in ``habits``.

    The score goes from 0, the usual, to 1: an amount above all earlier ones,
    for a receiver, with a method and at a time of day that are all new. Only
    the order of amounts counts, so it doesn't depend on their scale.
    """
    spark = t.sparkSession
    rows = distinct_transfers(t.where("txn_time is not null")).join(spark.read.parquet(f"{habits}/senders"), "sender_account_id")
    choices = spark.read.parquet(f"{habits}/choices")
    below = F.size(F.filter("amounts", lambda x: x < F.col("amount"))) / (AMOUNTS + 1)
    score = WEIGHTS["amount"] * below
    for side, choice in _choices().items():
        known = choices.where(F.col("side") == side).select("sender_account_id", F.col("choice").alias(f"_{side}"), F.col("times").alias(f"{side}_times"))
        rows = rows.withColumn(f"_{side}", choice).join(known, ["sender_account_id", f"_{side}"], "left")
        score += WEIGHTS[side] * (1 - F.coalesce(f"{side}_times", F.lit(0)) / F.col("transfers")) * F.when(F.col(f"{side}_times").isNull(), 1).otherwise(0.5)
    return rows.select("txn_id", "sender_account_id", score.cast("double").alias("score"))


def detect_unusual_transfers(t: DataFrame, out: str, days: int = 30) -> DataFrame:
    """Learn from all but the latest ``days`` days, and score the transfers of those days."""
    spark: SparkSession = t.sparkSession
    newest = t.agg(F.max("txn_time")).first()[0]
    if newest is None:
        return spark.createDataFrame([], "txn_id long, sender_account_id long, score double")
    cutoff = newest - timedelta(days=days)
    learn_habits(t, cutoff, out)
    return score_transfers(t.where(F.col("txn_time") > wall_time(cutoff)), out)
