"""Keeps transfers and amount per sender and calendar day current from a transfer stream."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrisk.streaming.snapshots import batch_label, complete_batches
from payrisk.streaming.streams import state_on_disk

#: Before any transfer has arrived, every day from here on is open.
FIRST_DAY = date(1000, 1, 1)
DAYS = "sender_account_id long, day date, txn_count long, total_amount decimal(22,2)"


def first_open_day(newest: datetime, delay: timedelta) -> date:
    """The first day that is still open once a transfer of time ``newest`` has
    arrived: a day closes when that is later than the day's end by more than ``delay``."""
    return (newest - delay - timedelta(microseconds=1)).date()


def _total(days: DataFrame) -> DataFrame:
    return days.groupBy("sender_account_id", "day").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"))


def start_velocity_stream(transfers: DataFrame, out: str, checkpoint: str, delay: timedelta = timedelta(days=3),
                          available_now: bool = True) -> StreamingQuery:
    """Add each arriving batch to the open days and emit the days that it closes.

    ``<out>/closed`` gets each sender's day once, when it closes. ``<out>/arrivals``
    holds every batch's own sums; those marked ``correction`` came after their
    day closed. ``<out>/open`` holds the days that may still grow, in two
    folders that take turns, so that a batch that is run again finds what it
    started from. ``<out>/marks`` is written last and makes a batch count.
    Replays are dropped however late they come, so the ids of all transfers
    stay in the stream's state.
    """
    spark = transfers.sparkSession

    def run_batch(batch: DataFrame, epoch_id: int) -> None:
        earlier = [b for b in complete_batches(spark, f"{out}/marks") if b < epoch_id]
        turn, label = len(earlier) % 2, f"batch_id={batch_label(epoch_id)}"
        newest, opened = None, FIRST_DAY
        if earlier:
            newest, opened = spark.read.parquet(f"{out}/marks/batch_id={batch_label(earlier[-1])}").first()

        (batch.groupBy("sender_account_id", F.to_date("txn_time").alias("day"))
         .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
              F.max("txn_time").alias("newest"))
         .withColumn("correction", F.col("day") < F.lit(opened))
         .write.mode("overwrite").parquet(f"{out}/arrivals/{label}"))
        arrived = spark.read.parquet(f"{out}/arrivals/{label}")
        newest = max(filter(None, (newest, arrived.agg(F.max("newest")).first()[0])), default=None)

        days = arrived.where(~F.col("correction")).drop("newest", "correction")
        if earlier:
            days = days.unionByName(spark.read.schema(DAYS).parquet(f"{out}/open/{1 - turn}").where(F.col("day") >= F.lit(opened)))
        _total(days).write.mode("overwrite").parquet(f"{out}/open/{turn}")
        opened = max(opened, first_open_day(newest, delay)) if newest else opened
        (spark.read.schema(DAYS).parquet(f"{out}/open/{turn}").where(F.col("day") < F.lit(opened))
         .write.mode("overwrite").parquet(f"{out}/closed/{label}"))
        (spark.createDataFrame([(newest, opened)], "newest timestamp_ntz, opened date").coalesce(1)
         .write.mode("overwrite").parquet(f"{out}/marks/{label}"))

    writer = (transfers.where(F.col("txn_time").isNotNull()).dropDuplicates(["txn_id"]).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(run_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.start()


def sender_velocity(spark: SparkSession, out: str) -> DataFrame:
    """All days so far: closed ones with their corrections, and open ones."""
    batches = complete_batches(spark, f"{out}/marks")
    if not batches:
        return spark.createDataFrame([], DAYS)
    opened = spark.read.parquet(f"{out}/marks/batch_id={batch_label(batches[-1])}").first()["opened"]
    counts = F.col("batch_id") <= batches[-1]
    closed = spark.read.schema(f"{DAYS}, batch_id long").parquet(f"{out}/closed").where(counts)
    late = spark.read.schema(f"{DAYS}, correction boolean, batch_id long").parquet(f"{out}/arrivals").where(counts & F.col("correction"))
    still_open = spark.read.schema(DAYS).parquet(f"{out}/open/{(len(batches) - 1) % 2}").where(F.col("day") >= F.lit(opened))
    return _total(closed.drop("batch_id").unionByName(late.drop("batch_id", "correction")).unionByName(still_open))


STREAM_SENDER_VELOCITY_SQL = """
SELECT sender_account_id, CAST(txn_time AS DATE) AS day, COUNT(*) AS txn_count, SUM(amount) AS total_amount
FROM (SELECT DISTINCT * FROM transfers WHERE txn_time IS NOT NULL) GROUP BY 1, 2
"""
