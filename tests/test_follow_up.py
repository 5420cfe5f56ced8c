"""Traced money, forecasts, day-by-day payment batches and the daily velocity
stream, on small made-up ledgers with answers worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrisk import schema as S
from payrisk.operators.daily import run_daily_batches
from payrisk.plans import forecast, tracing
from payrisk.plans.tracing import trace_blocked_money
from payrisk.sources.tables import read_tables
from payrisk.streaming import streams, velocity

from helpers import as_bag

NOON = datetime(2024, 1, 1, 12)


def transfers(spark, rows):
    """(txn_id, sender, receiver, amount, txn_time) as a ledger."""
    return spark.createDataFrame([(i, s, r, 9, Decimal(x), "SUCCESS", at) for i, s, r, x, at in rows], S.TRANSFERS)


def test_money_is_followed_for_a_day_at_each_account(spark):
    accounts = spark.createDataFrame([(1, 1, None, "BLOCKED"), (2, 1, None, "ACTIVE"), (3, 1, None, "Blocked")], S.ACCOUNTS)
    hour, second = timedelta(hours=1), timedelta(seconds=1)
    t = transfers(spark, [
        (1, 1, 2, 10, NOON),
        (2, 2, 4, 5, NOON),                                  # the same time: does not follow
        (3, 2, 5, 6, NOON + 24 * hour),                      # exactly 24 hours later
        (4, 2, 6, 7, NOON + 24 * hour + second),             # too late
        (5, 5, 2, 1, NOON + 25 * hour),                      # back to 2, which opens another day for it
        (6, 2, 7, 8, NOON + 49 * hour),
        (7, 3, 8, 9, NOON),                                  # not exactly BLOCKED
        (8, 7, 1, 2, NOON + 50 * hour), (9, 1, 7, 3, NOON + 51 * hour), (10, 1, 9, 4, None)])
    got = {r.account_id: tuple(r)[1:] for r in trace_blocked_money(t.union(t), accounts).collect()}
    assert got == {2: (1, NOON, 2, 11), 5: (2, NOON + 24 * hour, 1, 6), 7: (1, NOON + 49 * hour, 2, 11), 1: (5, NOON + 50 * hour, 1, 2)}


def test_money_is_followed_along_a_chain(spark):
    accounts = spark.createDataFrame([(0, 1, None, "BLOCKED")], S.ACCOUNTS)
    t = transfers(spark, [(k, k, k + 1, 1, NOON + timedelta(hours=20 * k)) for k in range(12)])
    assert {r.account_id: r.hops for r in trace_blocked_money(t, accounts).collect()} == {k: k for k in range(1, 13)}
    assert trace_blocked_money(t, accounts.where("false")).isEmpty()


def test_a_pass_of_the_trace_leaves_the_ledger_where_it_lies(spark):
    timed = transfers(spark, [(1, 1, 2, 10, NOON), (2, 2, 3, 5, NOON + timedelta(hours=1))]).withColumn("day", F.to_date("txn_time"))
    reach = spark.createDataFrame([(2, NOON.date(), NOON, None, None, None)],
                                  "account_id long, day date, after timestamp_ntz, until timestamp_ntz, was_after timestamp_ntz, was_until timestamp_ntz")
    tables = spark.catalog.listTables()
    with tracing._dealt_by_sender(timed) as dealt:
        found = tracing._next_hop(dealt, reach.hint("merge"))
        assert [r.txn_id for r in found.collect()] == [2]
        plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[2]
        assert plan.count("Exchange hashpartitioning") == 1            # the accounts and days, not the transfers
    assert spark.catalog.listTables() == tables


def test_sender_history_splits_at_the_cutoff(spark):
    day = timedelta(days=1)
    t = transfers(spark, [(1, 1, 2, 10, NOON), (2, 1, 2, 10, NOON + day), (3, 2, 1, 10, NOON), (4, 3, 1, 10, NOON + day),
                          (5, 2, 1, 10, NOON + 31 * day), (6, 1, 2, 10, None)])
    log = spark.createDataFrame([(1, 1, "x", NOON, None), (2, 2, "x", NOON + 40 * day, None), (3, 5, "x", None, None), (4, 3, "x", None, None)], S.FRAUD_LOG)
    got = {r.sender_account_id: (round(2.718281828459045 ** r.alerts) - 1, round(2.718281828459045 ** r.transfers) - 1, r.alerted)
           for r in forecast.sender_history(t.union(t), log.union(log), NOON).collect()}
    assert got == {1: (1, 1, True), 2: (0, 1, False)}
    known = forecast.sender_history(t, log, NOON, known=NOON + day)
    assert not known.where("alerted").count()


def test_forecast_ranks_as_well_as_past_alerts_and_ignores_later_data(spark, small_dir, scratch):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    x = read_tables(spark, folder)
    scores = forecast.predict_alerted_senders(x.transfers, x.fraud_log, scratch)
    quality = spark.read.parquet(f"{scratch}/quality").first()
    history = forecast.sender_history(x.transfers, x.fraud_log, quality.cutoff).select("alerts", "alerted").toPandas()
    ranks = history.alerts.rank()
    hit = int(history.alerted.sum())
    by_alerts = (ranks[history.alerted].sum() - hit * (hit + 1) / 2) / (hit * (len(history) - hit))
    assert quality.ranking_quality >= by_alerts - 0.05

    model = forecast.PipelineModel.load(f"{scratch}/model")
    earlier = x.fraud_log.where(f"fraud_time <= timestamp_ntz '{quality.cutoff}'")
    again = forecast.forecast(forecast.sender_history(x.transfers, earlier, quality.cutoff), model)
    assert as_bag(again.select("sender_account_id", "score").collect()) == as_bag(scores.select("sender_account_id", "score").collect())


def test_forecast_without_anything_to_learn_from(spark, scratch):
    t = transfers(spark, [(1, 1, 2, 10, NOON), (2, 1, 2, 10, NOON + timedelta(days=31))])
    none = spark.createDataFrame([], S.FRAUD_LOG)
    assert [tuple(r) for r in forecast.predict_alerted_senders(t, none, f"{scratch}/a").collect()] == [(1, 0.0, False)]
    assert forecast.predict_alerted_senders(t.where("false"), none, f"{scratch}/b").isEmpty()


def test_each_day_builds_on_the_day_before(spark, scratch):
    accounts = spark.createDataFrame([(1, 1, Decimal(50000), "ACTIVE"), (2, 2, Decimal(0), "ACTIVE")], S.ACCOUNTS)
    methods = spark.createDataFrame([(9, 1, "WALLET", "INACTIVE"), (8, 1, "UPI", "ACTIVE")], S.PAYMENT_METHODS)
    requests = spark.createDataFrame([
        (5, 1, 2, Decimal(20000), 9, NOON),                        # two alerts, so account 1 is blocked after this day
        (4, 2, 1, Decimal(100), 8, NOON),                          # too early: account 2 has nothing yet
        (1, 1, 2, Decimal(10), 8, NOON + timedelta(days=1)),       # from a blocked account
        (2, 2, 1, Decimal(20000), 8, NOON + timedelta(days=1)),    # paid from what came in the day before
        (3, 2, 1, Decimal(10), 8, None)], S.TRANSFER_REQUESTS)
    t, log = spark.createDataFrame([], S.TRANSFERS), spark.createDataFrame([], S.FRAUD_LOG)
    want = {(date(2024, 1, 1), 2, 1, 20000, 2, 1), (date(2024, 1, 2), 2, 2, 20010, 1, 0), (None, 1, 1, 10, 0, 0)}

    def posted():
        return sorted(r.txn_id for r in spark.read.parquet(f"{scratch}/transfers").collect())
    assert {tuple(r) for r in run_daily_batches(requests, accounts, methods, t, log, scratch).collect()} == want
    assert posted() == [1, 2, 3, 5]
    assert {tuple(r) for r in run_daily_batches(requests, accounts, methods, t, log, scratch, start=date(2024, 1, 2)).collect()} == want
    assert posted() == [1, 2, 3, 5]


def test_a_day_pays_from_a_balance_that_outgrew_its_declared_type(spark, scratch):
    most = Decimal("9999999999.99")
    accounts = spark.createDataFrame([(1, 1, Decimal(5), "ACTIVE"), (2, 2, most, "ACTIVE")], S.ACCOUNTS)
    methods = spark.createDataFrame([(8, 1, "NET_BANKING", "ACTIVE")], S.PAYMENT_METHODS)
    requests = spark.createDataFrame([(1, 1, 2, Decimal(5), 8, NOON), (2, 2, 1, most, 8, NOON + timedelta(days=1))], S.TRANSFER_REQUESTS)
    t, log = spark.createDataFrame([], S.TRANSFERS), spark.createDataFrame([], S.FRAUD_LOG)
    assert sorted(r.posted for r in run_daily_batches(requests, accounts, methods, t, log, scratch).collect()) == [1, 1]
    last = spark.read.parquet(f"{scratch}/accounts/batch_id=20240102")
    assert {r.account_id: r.balance for r in last.collect()} == {1: most, 2: 5}


@pytest.mark.parametrize("delay", [timedelta(0), timedelta(days=1), timedelta(days=900)])
def test_days_close_once_and_late_transfers_still_count(spark, scratch, delay):
    day = timedelta(days=1)
    files = [
        [(1, 1, 2, 10, NOON), (2, 1, 2, 5, NOON + day)],
        [(3, 1, 2, 1, NOON + 3 * day), (1, 1, 2, 10, NOON)],       # closes the first days; 1 is a replay
        [(4, 1, 2, -3, NOON), (5, 2, 1, 7, NOON), (6, 1, 2, 1, None)],
        [(7, 1, 2, 2, NOON + 3 * day), (4, 1, 2, -3, NOON)]]
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for rows in files:                                             # the stream stops and starts again for each file
        transfers(spark, rows).coalesce(1).write.mode("append").parquet(source)
        stream = streams.read_transfer_stream(spark, source, max_files=1)
        velocity.start_velocity_stream(stream, out, os.path.join(scratch, "checkpoint"), delay).awaitTermination()
    got = {tuple(r) for r in velocity.sender_velocity(spark, out).collect()}
    first = NOON.date()
    assert got == {(1, first, 2, 7), (2, first, 1, 7), (1, first + day, 1, 5), (1, first + 3 * day, 2, 3)}
    closed = sorted(tuple(r)[:4] for r in spark.read.parquet(f"{out}/closed").collect())
    assert closed == ([] if delay.days == 900 else [(1, first, 1, 10), (1, first + day, 1, 5)])
    late = spark.read.parquet(f"{out}/arrivals").where("correction").count()
    assert late == (0 if delay.days == 900 else 2)


def test_a_day_closes_when_a_transfer_is_later_by_more_than_the_delay():
    midnight = datetime(2024, 1, 5)
    assert velocity.first_open_day(midnight, timedelta(0)) == date(2024, 1, 4)
    assert velocity.first_open_day(midnight + timedelta(microseconds=1), timedelta(0)) == date(2024, 1, 5)
    assert velocity.first_open_day(midnight + timedelta(hours=5), timedelta(hours=6)) == date(2024, 1, 4)
