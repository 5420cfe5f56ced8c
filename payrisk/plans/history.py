"""Reports that replay history: overdrafts that were let through, blocking rules tried out, and alerts gathered into cases.

Each of them needs what came before or after a row within one account or
sender. These come from running sums over range-partitioned rows
(:func:`payrisk.operators.ordering.running_sums`), so the busiest account is
spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk import schema as S
from payrisk.functions.facts import distinct_alerts, distinct_transfers, seconds_between, wall_time
from payrisk.operators.ordering import running_sums, with_previous


def _seconds(time: Column) -> Column:
    """A time as whole seconds since 1970."""
    return seconds_between(wall_time(datetime(1970, 1, 1)), time)


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(24,0)") / 100).cast("decimal(22,2)")


def audit_overdrafts(t: DataFrame, a: DataFrame) -> DataFrame:
    """Posted transfers that the sender's balance at the time did not cover.

    Stored balances are those after all transfers. So the balance before a
    transfer is the stored one with this and all later transfers of the
    account taken back, which are summed from the latest to the earliest.
    Transfers without a time are left out.
    """
    timed = distinct_transfers(t.where(F.col("txn_time").isNotNull()))
    sender, receiver, cents = F.col("sender_account_id"), F.col("receiver_account_id"), _cents(F.col("amount"))
    moved = F.when(sender == receiver, 0).otherwise(cents).cast("long")
    legs = timed.select("txn_id", "txn_time", "amount", F.explode(F.array_compact(F.array(
        F.struct(sender.alias("account_id"), moved.alias("back"), F.lit(True).alias("sent")),
        F.when(sender != receiver, F.struct(receiver.alias("account_id"), (-cents).alias("back"), F.lit(False).alias("sent")))))).alias("leg"))
    legs = legs.select("txn_id", "txn_time", "amount", "leg.*", F.col("leg.back").alias("own"),
                       (-_seconds(F.col("txn_time"))).alias("latest"), (-F.col("txn_id")).alias("last"))
    later = running_sums(legs, "account_id", ["latest", "last"], ["back"]).where("sent")
    before = (F.col("balance") + _money(F.col("back") + F.col("own"))).cast("decimal(22,2)")
    return (later.join(a.where("balance is not null").select("account_id", "balance"), "account_id")
            .select("txn_id", F.col("account_id").alias("sender_account_id"), "txn_time", "amount", before.alias("balance_before"))
            .withColumn("shortfall", (F.col("amount") - F.col("balance_before")).cast("decimal(22,2)")).where("shortfall > 0"))


AUDIT_OVERDRAFTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers WHERE txn_time IS NOT NULL),
     legs AS (SELECT txn_id, txn_time, sender_account_id AS account_id, amount AS v FROM t
              UNION ALL SELECT txn_id, txn_time, receiver_account_id, -amount FROM t),
     net AS (SELECT txn_id, txn_time, account_id, SUM(v) AS v FROM legs GROUP BY ALL),
     back AS (SELECT txn_id, account_id, SUM(v) OVER (PARTITION BY account_id ORDER BY txn_time DESC, txn_id DESC) AS v FROM net)
SELECT t.txn_id, t.sender_account_id, t.txn_time, t.amount, a.balance + b.v AS balance_before, t.amount - a.balance - b.v AS shortfall
FROM t JOIN back b ON b.txn_id = t.txn_id AND b.account_id = t.sender_account_id
       JOIN accounts a ON a.account_id = t.sender_account_id
WHERE t.amount > a.balance + b.v
"""


def backtest_blocking(t: DataFrame, f: DataFrame) -> DataFrame:
    """For each number of alerts at which a sender could be blocked: who would have been, and which of their transfers it would have stopped.

    A transfer is stopped by every limit up to the number of alerts its
    sender had before it. So one running count of alerts per sender answers
    for all limits at once, and sums over these counts give the report.
    """
    transfers = distinct_transfers(t)
    alerts = distinct_alerts(f).select("fraud_id", "txn_id", "fraud_time")
    # Both are joined on the transfer's id; a transfer keeps the times of its alerts.
    times = alerts.groupBy("txn_id").agg(F.collect_list(_seconds(F.col("fraud_time"))).alias("times"))
    known = transfers.join(times, "txn_id", "left")
    event = "array<struct<at: bigint, alert: bigint, place: bigint>>"
    sent = F.when(F.col("txn_time").isNotNull(), F.array(F.struct(_seconds(F.col("txn_time")), F.lit(0), F.lit(0)))).otherwise(F.array()).cast(event)
    raised = F.coalesce(F.transform("times", lambda at, k: F.struct(at, F.lit(1), k)), F.array()).cast(event)
    events = known.select("txn_id", F.col("sender_account_id").alias("sender"), _cents(F.col("amount")).alias("cents"), F.col("times").isNotNull().alias("alerted"),
                          F.explode(F.concat(sent, raised)).alias("e")).select("txn_id", "sender", "cents", "alerted", "e.*").withColumn("before", F.col("alert"))
    # At the same second, a transfer comes before an alert and is not stopped by it.
    counted = running_sums(events, "sender", ["at", "alert", "txn_id", "place"], ["before"])

    # An alert that is its sender's n-th blocks one more account at n.
    is_alert, alerted = F.col("alert") == 1, F.col("alerted")

    def count_if(condition: Column, what: Column | int = 1) -> Column:
        return F.sum(F.when(condition, what).otherwise(0)).cast("long")
    per_limit = counted.groupBy((F.col("before") + F.col("alert")).alias("n")).agg(
        count_if(is_alert).alias("blocked_accounts"), count_if(~is_alert & alerted).alias("alerted_transfers"),
        count_if(~is_alert & alerted, F.col("cents")).alias("alerted_amount"), count_if(~is_alert & ~alerted).alias("clean_transfers"),
        count_if(~is_alert & ~alerted, F.col("cents")).alias("clean_amount")).where("n > 0")
    # Stopped at n: all with n or more alerts before them, so sum from the highest count down, each row itself included.
    sums = ["alerted_transfers", "alerted_amount", "clean_transfers", "clean_amount"]
    down = per_limit.select(F.lit(0).cast("long").alias("all"), (-F.col("n")).alias("down"), "n", "blocked_accounts", *sums, *(F.col(c).alias(f"own_{c}") for c in sums))
    total = {c: F.col(c) + F.col(f"own_{c}") for c in sums}
    return running_sums(down, "all", ["down"], sums).where("blocked_accounts > 0").select(
        "n", "blocked_accounts", total["alerted_transfers"].alias("alerted_transfers"), _money(total["alerted_amount"]).alias("alerted_amount"),
        total["clean_transfers"].alias("clean_transfers"), _money(total["clean_amount"]).alias("clean_amount"))


BACKTEST_BLOCKING_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
     f AS (SELECT DISTINCT f.fraud_id, f.txn_id, f.fraud_time, t.sender_account_id FROM fraud_log f JOIN t ON t.txn_id = f.txn_id),
     block AS (SELECT sender_account_id, fraud_time, ROW_NUMBER() OVER (PARTITION BY sender_account_id ORDER BY fraud_time, fraud_id) AS n
               FROM f WHERE fraud_time IS NOT NULL),
     stopped AS (SELECT b.n, t.amount, t.txn_id IN (SELECT txn_id FROM f) AS alerted
                 FROM block b JOIN t ON t.sender_account_id = b.sender_account_id AND t.txn_time > b.fraud_time)
SELECT n, k AS blocked_accounts, COUNT(amount) FILTER (alerted) AS alerted_transfers, COALESCE(SUM(amount) FILTER (alerted), 0) AS alerted_amount,
       COUNT(amount) FILTER (NOT alerted) AS clean_transfers, COALESCE(SUM(amount) FILTER (NOT alerted), 0) AS clean_amount
FROM (SELECT n, COUNT(*) AS k FROM block GROUP BY n) LEFT JOIN stopped USING (n) GROUP BY n, k
"""


def case_alerts(f: DataFrame, t: DataFrame, pause: timedelta = timedelta(hours=24)) -> DataFrame:
    """Every pending alert on a known transfer, with ``case_no``, which numbers the cases of its sender.

    A sender's alerted transfers stay in one case while each comes at most
    ``pause`` after the one before it. Case 0 holds those without a time.
    """
    pending = distinct_alerts(f.where(F.col("case_status") == S.PENDING)).select("fraud_id", "txn_id", F.nullif(F.trim("reason"), F.lit("")).alias("reason"))
    sent = distinct_transfers(t).select("txn_id", "sender_account_id", "txn_time", "amount")
    rows = sent.join(pending.groupBy("txn_id").agg(F.collect_list(F.struct("fraud_id", "reason")).alias("alerts")), "txn_id")
    order = [F.col("txn_time").asc_nulls_last(), F.col("txn_id").asc()]
    seen = with_previous(rows, "sender_account_id", order, ["txn_time"], key="txn_id")
    timed, earlier = F.col("txn_time").isNotNull(), F.col("prev_txn_time")
    opens = timed & (earlier.isNull() | (seconds_between(earlier, F.col("txn_time")) > int(pause.total_seconds())))
    at = F.when(timed, _seconds(F.col("txn_time"))).otherwise(0)
    flagged = seen.withColumns({"case_no": opens.cast("long"), "opens": opens.cast("long"), "at": at}).drop("prev_txn_time")
    numbered = running_sums(flagged, "sender_account_id", ["at", "txn_id"], ["case_no"])
    return numbered.withColumn("case_no", F.when(timed, F.col("case_no") + F.col("opens")).otherwise(0)).select(
        "sender_account_id", "case_no", "txn_id", "txn_time", "amount", F.posexplode("alerts").alias("place", "alert")) \
        .select("sender_account_id", "case_no", "txn_id", "txn_time", "amount", "place", "alert.*")


def open_fraud_cases(f: DataFrame, t: DataFrame, out: str) -> DataFrame:
    """One row per case of :func:`case_alerts`, known by its smallest fraud_id.

    Which alert belongs to which case is written to ``<out>/case_alerts``.
    """
    spark = f.sparkSession
    case_alerts(f, t).write.mode("overwrite").parquet(f"{out}/alerts")
    alerts = spark.read.parquet(f"{out}/alerts")
    first = F.col("place") == 0
    cases = alerts.groupBy("sender_account_id", "case_no").agg(
        F.min("fraud_id").alias("case_id"), F.min("txn_time").alias("first_txn"), F.max("txn_time").alias("last_txn"), F.count("*").alias("alerts"),
        F.count_if(first).alias("transfers"), F.sum(F.when(first, F.col("amount"))).cast("decimal(22,2)").alias("amount"),
        F.sort_array(F.collect_set("reason")).alias("reasons"))
    cases.write.mode("overwrite").parquet(f"{out}/cases")
    cases = spark.read.parquet(f"{out}/cases")
    keys = ["sender_account_id", "case_no"]
    alerts.select(*keys, "fraud_id").join(cases.select(*keys, "case_id"), keys).select("case_id", "fraud_id").write.mode("overwrite").parquet(f"{out}/case_alerts")
    return cases.select("case_id", "sender_account_id", "first_txn", "last_txn", "alerts", "transfers", "amount", "reasons")


OPEN_FRAUD_CASES_SQL = """
WITH f AS (SELECT DISTINCT fraud_id, txn_id, NULLIF(TRIM(reason), '') AS reason FROM fraud_log WHERE case_status = 'Pending'),
     t AS (SELECT DISTINCT txn_id, sender_account_id, txn_time, amount FROM transfers WHERE txn_id IN (SELECT txn_id FROM f)),
     s AS (SELECT *, CASE WHEN txn_time - LAG(txn_time) OVER w <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS opens
           FROM t WHERE txn_time IS NOT NULL WINDOW w AS (PARTITION BY sender_account_id ORDER BY txn_time, txn_id)),
     c AS (SELECT txn_id, sender_account_id, txn_time, amount, SUM(opens) OVER (PARTITION BY sender_account_id ORDER BY txn_time, txn_id) AS case_no FROM s
           UNION ALL SELECT txn_id, sender_account_id, txn_time, amount, 0 FROM t WHERE txn_time IS NULL),
     x AS (SELECT c.*, f.fraud_id, f.reason, ROW_NUMBER() OVER (PARTITION BY c.txn_id ORDER BY f.fraud_id) AS place FROM c JOIN f ON f.txn_id = c.txn_id)
SELECT MIN(fraud_id) AS case_id, sender_account_id, MIN(txn_time) AS first_txn, MAX(txn_time) AS last_txn, COUNT(*) AS alerts,
       COUNT(DISTINCT txn_id) AS transfers, SUM(amount) FILTER (place = 1) AS amount,
       COALESCE(LIST_SORT(LIST(DISTINCT reason) FILTER (reason IS NOT NULL)), []) AS reasons
FROM x GROUP BY sender_account_id, case_no
"""
