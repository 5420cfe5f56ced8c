"""Money flows between accounts: parties, flows, fan-out and round trips.

Transfers are directed sender-to-receiver edges. Reports go at most two hops
and always aggregate edges to one row per pair or account before joining, so
no join multiplies a hot account's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.facts import blank_to_null, distinct_transfers

# Rows produced by one task when a report has to expand a count into copies.
EXPAND_CHUNK = 1_000_000


def transfer_parties(t: DataFrame, a: DataFrame, u: DataFrame) -> DataFrame:
    """Each transfer whose both accounts have a known owner, with both names."""
    owners = (a.select("account_id", "user_id")
              .join(u.select("user_id", blank_to_null("name").alias("name")), "user_id")
              .select("account_id", "name"))
    return (distinct_transfers(t).select("txn_id", "sender_account_id", "receiver_account_id", "amount")
            .join(owners.select(F.col("account_id").alias("sender_account_id"),
                                F.col("name").alias("sender")), "sender_account_id")
            .join(owners.select(F.col("account_id").alias("receiver_account_id"),
                                F.col("name").alias("receiver")), "receiver_account_id")
            .select("txn_id", "sender", "receiver", "amount"))


def account_flows(t: DataFrame) -> DataFrame:
    """Total sent and received per account seen in any transfer; a missing side is 0.

    Each transfer becomes two signed legs in one pass, then one aggregation by
    account; the hot settlement account is combined map-side.
    """
    legs = distinct_transfers(t).select(F.explode(F.array(
        F.struct(F.col("sender_account_id").alias("acc"), F.col("amount").alias("debit"),
                 F.lit(None).cast("decimal(12,2)").alias("credit")),
        F.struct(F.col("receiver_account_id").alias("acc"),
                 F.lit(None).cast("decimal(12,2)").alias("debit"),
                 F.col("amount").alias("credit")))).alias("leg")).select("leg.*")
    zero = F.lit(0).cast("decimal(22,2)")
    return legs.groupBy("acc").agg(
        F.coalesce(F.sum("debit"), zero).cast("decimal(22,2)").alias("total_debit"),
        F.coalesce(F.sum("credit"), zero).cast("decimal(22,2)").alias("total_credit"))


ACCOUNT_FLOWS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
     legs AS (SELECT sender_account_id AS acc, amount AS debit, 0 AS credit FROM t
              UNION ALL SELECT receiver_account_id, 0, amount FROM t)
SELECT acc, CAST(SUM(debit) AS DECIMAL(22,2)) AS total_debit,
       CAST(SUM(credit) AS DECIMAL(22,2)) AS total_credit
FROM legs GROUP BY acc
"""


def net_outflow(t: DataFrame) -> DataFrame:
    """Sent minus received for every account seen in a transfer, largest first."""
    flows = account_flows(t)
    return (flows.select("acc", (F.col("total_debit") - F.col("total_credit"))
                         .cast("decimal(23,2)").alias("net_outflow"))
            .orderBy(F.desc("net_outflow"), "acc"))


NET_OUTFLOW_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
     legs AS (SELECT sender_account_id AS acc, amount AS v FROM t
              UNION ALL SELECT receiver_account_id, -amount FROM t)
SELECT acc, CAST(SUM(v) AS DECIMAL(23,2)) AS net_outflow FROM legs GROUP BY acc
"""


def fan_out_senders(t: DataFrame, more_than: int = 5) -> DataFrame:
    """Senders with more than ``more_than`` distinct receivers (exact)."""
    return (t.select("sender_account_id", "receiver_account_id").distinct()
            .groupBy("sender_account_id").agg(F.count(F.lit(1)).alias("receivers"))
            .where(F.col("receivers") > more_than).select("sender_account_id"))


FAN_OUT_SENDERS_SQL = """
SELECT sender_account_id FROM transfers GROUP BY 1 HAVING COUNT(DISTINCT receiver_account_id) > 5
"""


def circular_pair_counts(t: DataFrame) -> DataFrame:
    """``(sender_account_id, receiver_account_id, m, n)`` for pairs paid both ways:
    ``m`` transfers from sender to receiver and ``n`` back (``n = m`` for a
    self-transfer pair)."""
    pairs = (distinct_transfers(t).groupBy("sender_account_id", "receiver_account_id")
             .agg(F.count(F.lit(1)).alias("m")))
    back = pairs.select(F.col("receiver_account_id").alias("sender_account_id"),
                        F.col("sender_account_id").alias("receiver_account_id"),
                        F.col("m").alias("n"))
    return pairs.join(back, ["sender_account_id", "receiver_account_id"])


def circular_transfers(t: DataFrame, expand: bool = True) -> DataFrame:
    """Pairs that sent money to each other: ``m * n`` identical rows for a pair
    with ``m`` transfers one way and ``n`` the other.

    The pair counts are joined, never the transfers, so the join is one row
    per pair. The copies are then generated in chunks of at most
    ``EXPAND_CHUNK`` rows, spread over tasks, so a busy pair does not produce
    its whole block in one task. ``expand=False`` returns the counts instead.
    """
    counts = circular_pair_counts(t)
    if not expand:
        return counts.select("sender_account_id", "receiver_account_id",
                             (F.col("m") * F.col("n")).alias("copies"))
    total = F.col("m") * F.col("n")
    chunks = counts.select(
        "sender_account_id", "receiver_account_id", total.alias("copies"),
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((total - 1) / EXPAND_CHUNK).cast("long"))).alias("chunk"))
    sized = chunks.select(
        "sender_account_id", "receiver_account_id",
        F.least(F.lit(EXPAND_CHUNK).cast("long"),
                F.col("copies") - F.col("chunk") * EXPAND_CHUNK).alias("size"), "chunk")
    spread = sized.repartition("sender_account_id", "receiver_account_id", "chunk")
    return spread.select("sender_account_id", "receiver_account_id",
                         F.explode(F.sequence(F.lit(1).cast("long"), F.col("size"))).alias("_copy")
                         ).drop("_copy")


CIRCULAR_PAIR_COUNTS_SQL = """
WITH p AS (SELECT sender_account_id, receiver_account_id, COUNT(*) AS m
           FROM (SELECT DISTINCT * FROM transfers) GROUP BY 1, 2)
SELECT a.sender_account_id, a.receiver_account_id, a.m * b.m AS copies
FROM p a JOIN p b ON a.sender_account_id = b.receiver_account_id
                 AND a.receiver_account_id = b.sender_account_id
"""
