"""Processes transfer requests as one payment batch per calendar day."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk import schema as S
from payrisk.functions.facts import wall_time
from payrisk.operators.ledger import SNAPSHOT, opening_alerts, process_payments

SUMMARY = "day date, requests long, posted long, posted_amount decimal(22,2), new_alerts long, newly_blocked long"


def _on(day: date | None) -> Column:
    """Requests of ``day``, as a range that reaches the scan."""
    at = F.col("request_time")
    if day is None:
        return at.isNull()
    start = datetime.combine(day, time())
    return (at >= wall_time(start)) & (at < wall_time(start + timedelta(days=1)))


def run_daily_batches(requests: DataFrame, a: DataFrame, pm: DataFrame, t: DataFrame, f: DataFrame, out: str,
                      start: date | None = None) -> DataFrame:
    """Run each day's requests on what the day before left; one summary row per day.

    The history is read once, for the alerts standing against each sender;
    after that, a day reads its own requests and the accounts and standing
    alerts of the day before.

    Requests without a time form a last batch. Every day writes its outcomes,
    transfers, alerts and account snapshot under its own name in ``out``, and
    its summary last; a day that is run again replaces only its own. After a
    stop, ``start`` names the day to go on from: earlier days are then taken
    as they were written.
    """
    spark = requests.sparkSession
    days = sorted((r[0] for r in requests.select(F.to_date("request_time")).distinct().collect()), key=lambda d: d or date.max)
    names = ["undated" if day is None else f"{day:%Y%m%d}" for day in days]

    def written(table: str, before: int) -> list[str]:
        return [f"{out}/{table}/batch_id={name}" for name in names[:before]]

    for k, day in enumerate(days):
        if start and day and day < start:
            continue
        if k:
            accounts = spark.read.schema(SNAPSHOT).parquet(written("accounts", k)[-1])
            standing = spark.read.parquet(written("standing_alerts", k)[-1])
        else:
            accounts, standing = a, opening_alerts(t, f)
        done = process_payments(requests.where(_on(day)), accounts, pm, standing, out, names[k])
        posted = done.transfers.agg(F.count(F.lit(1)), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)")).first()
        opened = accounts.where(~F.col("account_status").eqNullSafe(S.BLOCKED)).select("account_id")
        blocked = done.accounts.where(F.col("account_status") == S.BLOCKED).join(opened, "account_id", "left_semi").count()
        (spark.createDataFrame([(day, done.outcomes.count(), *posted, done.alerts.count(), blocked)], SUMMARY).coalesce(1)
         .write.mode("overwrite").parquet(f"{out}/days/batch_id={names[k]}"))
    if not days:
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).parquet(*written("days", len(days)))
