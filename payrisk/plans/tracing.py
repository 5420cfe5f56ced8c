"""Follows money out of blocked accounts through the accounts that quickly passed it on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from payrisk import schema as S
from payrisk.functions.facts import distinct_transfers
from payrisk.session import ensure_checkpoint_dir, shared_folder


COLUMNS = ("txn_id", "receiver_account_id", "amount", "txn_time")


def _follows(after: str, until: str) -> Column:
    """Whether a transfer at ``txn_time`` follows money that its sender received."""
    return F.coalesce(F.col("txn_time") > F.col(after), F.lit(False)) | F.coalesce(F.col("txn_time") <= F.col(until), F.lit(False))


def _reach(traced: DataFrame) -> DataFrame:
    """(account_id, day, after, until): when money from ``traced`` can leave again.

    A transfer follows money that came in on the same day if it is later than
    the day's first receipt, and money of the day before if it is within 24
    hours of that day's last one. So two times per account and day say all.
    """
    day = F.to_date("txn_time")
    none = F.lit(None).cast("timestamp_ntz")
    return (traced.select(F.col("receiver_account_id").alias("account_id"), F.explode(F.array(
                F.struct(day.alias("day"), F.col("txn_time").alias("after"), none.alias("until")),
                F.struct(F.date_add(day, 1).alias("day"), none.alias("after"), (F.col("txn_time") + F.expr("interval 1 day")).alias("until")))).alias("w"))
            .groupBy("account_id", "w.day").agg(F.min("w.after").alias("after"), F.max("w.until").alias("until")))


@contextmanager
def _dealt_by_sender(timed: DataFrame) -> Iterator[DataFrame]:
    """``timed`` in a table of its own, in buckets by sender and day, until the block ends.

    Joins on both columns then find its rows where they lie, however often
    they read it. The day spreads a busy sender over the buckets.
    """
    spark = timed.sparkSession
    keys, name = ("sender_account_id", "day"), f"timed_transfers_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        timed.repartition(buckets, *keys).write.bucketBy(buckets, *keys).format("parquet").saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _next_hop(passed_on: DataFrame, wider: DataFrame) -> DataFrame:
    """Transfers that follow money which the last pass found, and none found before."""
    return (passed_on.join(wider.withColumnRenamed("account_id", "sender_account_id"), ["sender_account_id", "day"])
            .where(_follows("after", "until") & ~_follows("was_after", "was_until")).select(*COLUMNS))


def trace_blocked_money(t: DataFrame, a: DataFrame) -> DataFrame:
    """Accounts that received traced transfers, with the fewest hops from a blocked account.

    A transfer is traced if its sender is blocked, or received a traced
    transfer earlier and at most 24 hours before. Each pass adds the transfers
    one hop further, until none is left. It compares the ledger only with the
    accounts and days that the pass before opened or widened, one row each, so
    neither busy accounts nor long chains multiply rows. The ledger is dealt out
    once; a pass moves only those accounts and days.
    """
    spark = t.sparkSession
    ensure_checkpoint_dir(spark)
    blocked = a.where(F.col("account_status") == S.BLOCKED).select(F.col("account_id").alias("sender_account_id"), F.lit(True).alias("blocked"))
    timed = (distinct_transfers(t.where(F.col("txn_time").isNotNull())).join(blocked, "sender_account_id", "left")
             .select("txn_id", "sender_account_id", "receiver_account_id", "amount", "txn_time", "blocked",
                     F.to_date("txn_time").alias("day")))
    out = shared_folder(spark, f"traced-{uuid4().hex}")

    with _dealt_by_sender(timed) as dealt:
        passed_on = dealt.where(F.col("blocked").isNull())
        found, hop, reach = dealt.where("blocked").select(*COLUMNS), 1, None
        while True:
            found.write.parquet(f"{out}/hop={hop}")
            found = spark.read.schema(found.schema).parquet(f"{out}/hop={hop}")
            if found.isEmpty():
                break
            now = _reach(found).select("account_id", "day", "after", "until", F.lit(True).alias("new"))
            if reach is not None:
                now = now.unionByName(reach.select("account_id", "day", "after", "until", F.lit(False).alias("new")))
            reach = (now.groupBy("account_id", "day")
                     .agg(F.min("after").alias("after"), F.max("until").alias("until"),
                          F.min(F.when(~F.col("new"), F.col("after"))).alias("was_after"),
                          F.max(F.when(~F.col("new"), F.col("until"))).alias("was_until")).checkpoint())
            wider = reach.where(~F.col("after").eqNullSafe(F.col("was_after")) | ~F.col("until").eqNullSafe(F.col("was_until")))
            found = _next_hop(passed_on, wider)
            hop += 1

    return (spark.read.schema(found.schema.add("hop", IntegerType())).parquet(out)
            .groupBy(F.col("receiver_account_id").alias("account_id"))
            .agg(F.min("hop").alias("hops"), F.min("txn_time").alias("first_reached"), F.count(F.lit(1)).alias("traced_transfers"),
                 F.sum("amount").cast("decimal(22,2)").alias("traced_amount")))


TRACE_BLOCKED_MONEY_SQL = """
WITH RECURSIVE
t AS (SELECT DISTINCT txn_id, sender_account_id AS s, receiver_account_id AS r, amount, txn_time AS sent FROM transfers WHERE txn_time IS NOT NULL),
traced(txn_id, r, amount, sent, hop) AS (
    SELECT txn_id, r, amount, sent, 1 FROM t WHERE s IN (SELECT account_id FROM accounts WHERE account_status = 'BLOCKED')
  UNION
    SELECT t.txn_id, t.r, t.amount, t.sent, traced.hop + 1
    FROM traced JOIN t ON t.s = traced.r AND t.sent > traced.sent AND t.sent <= traced.sent + INTERVAL 24 HOUR),
first AS (SELECT txn_id, r, amount, sent, MIN(hop) AS hop FROM traced GROUP BY ALL)
SELECT r AS account_id, MIN(hop) AS hops, MIN(sent) AS first_reached, COUNT(*) AS traced_transfers, SUM(amount) AS traced_amount
FROM first GROUP BY r
"""
