"""Shared building blocks over the fact tables.

The stored feeds carry exact replays: rows equal in ``txn_id`` (transfers) or
``fraud_id`` (alerts) are copies. Every report counts a transfer once per
``txn_id`` and an alert once per ``fraud_id``, so they start from these
helpers. Deduplication shuffles on the id, which is uniform whatever the
skew of senders; joins on ``txn_id`` afterwards reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSFER_COLUMNS = ("txn_id", "sender_account_id", "receiver_account_id",
                    "payment_id", "amount", "txn_status", "txn_time")


def distinct_transfers(t: DataFrame) -> DataFrame:
    """One row per ``txn_id``."""
    return t.dropDuplicates(["txn_id"])


def distinct_alerts(f: DataFrame) -> DataFrame:
    """One row per ``fraud_id``."""
    return f.dropDuplicates(["fraud_id"])


def alert_counts(f: DataFrame) -> DataFrame:
    """``(txn_id, alerts)``: distinct alerts per alerted transfer id.

    Copies of an alert agree in txn_id too. Naming it lets alerts that are
    stored by txn_id be counted where they lie.
    """
    return (f.dropDuplicates(["txn_id", "fraud_id"]).groupBy("txn_id")
            .agg(F.count(F.lit(1)).alias("alerts")))


def with_alert_counts(t: DataFrame, f: DataFrame) -> DataFrame:
    """Distinct transfers with ``alerts`` (0 for clean ones) and ``weight``.

    ``weight`` is ``greatest(alerts, 1)``: the number of rows a transfer
    stands for once joined to its alerts, which is how per-row reports weigh
    a transfer with several alerts. Alerts naming no transfer drop out.
    """
    return (distinct_transfers(t)
            .join(alert_counts(f), "txn_id", "left")
            .withColumn("alerts", F.coalesce("alerts", F.lit(0)).cast("long"))
            .withColumn("weight", F.greatest(F.col("alerts"), F.lit(1)).cast("long")))


def alerted_transfers(t: DataFrame, f: DataFrame) -> DataFrame:
    """Distinct transfers that carry at least one alert, with ``alerts``."""
    return distinct_transfers(t).join(alert_counts(f), "txn_id", "inner")


def blank_to_null(c) -> "F.Column":
    """A text column with empty strings read as NULL."""
    return F.nullif(F.col(c) if isinstance(c, str) else c, F.lit(""))


def sender_owners(a: DataFrame, u: DataFrame) -> DataFrame:
    """``(sender_account_id, name)`` for accounts whose owner is a known user."""
    return (a.select("account_id", "user_id")
            .join(u.select("user_id", blank_to_null("name").alias("name")), "user_id")
            .select(F.col("account_id").alias("sender_account_id"), "name"))


def wall_time(moment) -> "F.Column":
    """A ``timestamp_ntz`` literal for a naive ``datetime``, built from text so
    that no session or machine time zone can shift it."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def seconds_between(earlier, later) -> "F.Column":
    """Whole seconds from ``earlier`` to ``later`` (``timestamp_ntz`` columns or
    literals), from calendar days and seconds of day, so that no time zone or
    daylight-saving change enters the difference."""
    def of_day(c):
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    days = F.datediff(F.to_date(later), F.to_date(earlier)).cast("long")
    return days * 86400 + (of_day(later) - of_day(earlier)).cast("long")
