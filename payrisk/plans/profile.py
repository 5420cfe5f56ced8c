"""Per-sender risk profiles and approximate statistics for very large ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.facts import distinct_transfers, with_alert_counts
from payrisk.plans.scoring import risk_points


def sender_risk_profile(t: DataFrame, f: DataFrame) -> DataFrame:
    """One row per sender: activity, exact fan-out, alerts and risk score.

    One aggregation over transfers weighted by their alert counts, and one
    over distinct (sender, receiver) pairs; both combine map-side.
    """
    scored = (with_alert_counts(t, f).groupBy("sender_account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(22,2)").alias("total_sent"),
        F.sum("alerts").cast("long").alias("alerts"),
        F.sum(risk_points()).cast("long").alias("risk_score"),
        F.min("txn_time").alias("first_txn"),
        F.max("txn_time").alias("last_txn")))
    fanout = (t.select("sender_account_id", "receiver_account_id").distinct()
              .groupBy("sender_account_id").agg(F.count(F.lit(1)).alias("receivers")))
    return (scored.join(fanout, "sender_account_id")
            .select("sender_account_id", "txn_count", "total_sent", "receivers", "alerts",
                    "risk_score", "first_txn", "last_txn"))


SENDER_RISK_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
     a AS (SELECT txn_id, COUNT(*) AS k FROM (SELECT DISTINCT * FROM fraud_log) GROUP BY 1),
     j AS (SELECT t.*, COALESCE(a.k, 0) AS k FROM t LEFT JOIN a ON a.txn_id = t.txn_id)
SELECT sender_account_id, COUNT(*) AS txn_count, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_sent,
       COUNT(DISTINCT receiver_account_id) AS receivers, CAST(SUM(k) AS BIGINT) AS alerts,
       CAST(SUM(3 * k + GREATEST(k, 1) * CASE WHEN amount > 100000 THEN 2 ELSE 1 END) AS BIGINT) AS risk_score,
       MIN(txn_time) AS first_txn, MAX(txn_time) AS last_txn
FROM j GROUP BY 1
"""


def approx_distinct_receivers(t: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct receivers per sender, from one HyperLogLog sketch each.

    A sketch starts as a list of what it has seen and grows with the sender's
    receivers up to ``2 ** precision`` registers, so small fan-outs are exact
    and cheap, and a busy sender's sketches are merged from all tasks.
    """
    sketch = F.hll_sketch_agg("receiver_account_id", precision)
    return t.groupBy("sender_account_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("receivers_estimate"))


def approx_median_amount(t: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """A stored amount whose rank is within ``1 / accuracy`` of the middle
    (Greenwald-Khanna summaries merged across tasks); NULL on no transfers."""
    return distinct_transfers(t).agg(
        F.percentile_approx("amount", 0.5, accuracy).cast("decimal(12,2)").alias("median_amount"))
