"""Replayed history and learned habits, on small made-up ledgers with answers worked out by hand."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from payrisk import schema as S
from payrisk.plans import habits, history

NOON = datetime(2024, 1, 1, 12)
HOUR = timedelta(hours=1)


def transfers(spark, rows):
    """(txn_id, sender, receiver, amount, txn_time) as a ledger."""
    return spark.createDataFrame([(i, s, r, 9, Decimal(x), "SUCCESS", at) for i, s, r, x, at in rows], S.TRANSFERS)


def alerts(spark, rows):
    """(fraud_id, txn_id, reason, fraud_time, case_status) as an alert log."""
    return spark.createDataFrame(rows, S.FRAUD_LOG)


def test_overdrafts_are_found_from_todays_balances(spark):
    accounts = spark.createDataFrame([(1, 1, Decimal(10), "ACTIVE"), (2, 1, Decimal(0), "BLOCKED"), (3, 1, None, "ACTIVE")], S.ACCOUNTS)
    t = transfers(spark, [
        (5, 1, 2, 40, NOON),                    # 1 had 30 before it
        (4, 2, 1, 20, NOON + HOUR),             # 2 had 40 - 0 before it
        (6, 2, 2, 21, NOON + 2 * HOUR),         # a self-transfer needs 21 and has 20
        (7, 2, 9, 20, NOON + 3 * HOUR),         # exactly what is left
        (8, 3, 1, 0, NOON), (9, 9, 1, 0, NOON), (10, 1, 2, 999, None)])
    got = {r.txn_id: (r.balance_before, r.shortfall) for r in history.audit_overdrafts(t.union(t), accounts).collect()}
    assert got == {5: (30, 10), 6: (20, 1)}
    richer = accounts.withColumn("balance", (accounts.balance + 1).cast(S.MONEY))
    assert {r.txn_id: r.shortfall for r in history.audit_overdrafts(t, richer).collect()} == {5: 9}


def test_blocking_at_each_number_of_alerts(spark):
    t = transfers(spark, [(1, 1, 2, 10, NOON), (2, 1, 2, 20, NOON + HOUR), (3, 1, 2, 30, NOON + 2 * HOUR), (4, 2, 1, 5, NOON), (5, 1, 2, 7, None)])
    log = alerts(spark, [(101, 1, "x", NOON, None), (201, 2, "x", NOON + HOUR, None), (202, 2, "y", NOON + HOUR, None), (401, 4, "x", None, None), (901, 99, "x", NOON, None)])
    got = [tuple(r) for r in history.backtest_blocking(t.union(t), log.union(log)).orderBy("n").collect()]
    assert got == [(1, 1, 1, 20, 1, 30), (2, 1, 0, 0, 1, 30), (3, 1, 0, 0, 1, 30)]
    assert history.backtest_blocking(t, log.where("false")).isEmpty()


def test_alerts_within_a_day_of_each_other_are_one_case(spark, scratch):
    t = transfers(spark, [(1, 1, 2, 10, NOON), (2, 1, 2, 20, NOON + 24 * HOUR), (3, 1, 2, 30, NOON + 48 * HOUR + timedelta(seconds=1)),
                          (4, 1, 2, 40, None), (5, 1, 2, 50, None), (6, 2, 1, 60, NOON), (7, 1, 2, 70, NOON + 36 * HOUR)])
    log = alerts(spark, [(12, 1, " b ", None, "Pending"), (11, 1, "a", None, "Pending"), (21, 2, "a", None, "Pending"), (31, 3, " ", None, "Pending"),
                         (41, 4, None, None, "Pending"), (51, 5, "B", None, "Pending"), (61, 6, "a", None, "Reviewed"), (71, 7, "a", None, "pending"), (99, 98, "a", None, "Pending")])
    got = {tuple(r)[:1] + tuple(r)[4:7] + (tuple(r.reasons),) for r in history.open_fraud_cases(log.union(log), t.union(t), scratch).collect()}
    assert got == {(11, 3, 2, 30, ("a", "b")), (31, 1, 1, 30, ()), (41, 2, 2, 90, ("B",))}
    held = sorted(map(tuple, spark.read.parquet(f"{scratch}/case_alerts").select("case_id", "fraud_id").collect()))
    assert held == [(11, 11), (11, 12), (11, 21), (31, 31), (41, 41), (41, 51)]


def chance_above(high: list[float], low: list[float]) -> float:
    return sum((a > b) + (a == b) / 2 for a in high for b in low) / (len(high) * len(low))


def test_departures_from_habits_score_higher_at_any_scale(spark, scratch):
    rng = random.Random(6)
    rows, kinds = [], {}
    for sender in range(60):
        usual = rng.sample(range(1000, 1200), 8)
        amounts = [rng.randint(100, 9000) for _ in range(40)]
        for amount in amounts:
            rows.append((len(rows), sender, rng.choice(usual), amount, NOON + timedelta(hours=rng.randint(0, 24 * 40))))
        known = [r[2] for r in rows if r[1] == sender]
        for kind in ("new and large", "new", "known") * 3:
            amount = max(amounts) + 1 if "large" in kind else rng.randint(1, sorted(amounts)[19])
            kinds[len(rows)] = kind
            rows.append((len(rows), sender, rng.choice(known) if kind == "known" else 5000 + len(rows), amount, NOON + timedelta(days=60, hours=rng.randint(0, 99))))
    rows += [(len(rows) + k, 77, 1, 5, NOON + timedelta(days=70 * (k // 9))) for k in range(10)]          # only 9 earlier ones: no habits yet
    scores = {r.txn_id: r.score for r in habits.detect_unusual_transfers(transfers(spark, rows), f"{scratch}/a").collect()}
    assert scores.keys() == kinds.keys() and all(0 <= x <= 1 for x in scores.values())
    of = {kind: [scores[i] for i, k in kinds.items() if k == kind] for kind in set(kinds.values())}
    assert chance_above(of["new and large"], of["known"]) >= 0.95 and chance_above(of["new"], of["known"]) >= 0.7
    scaled = transfers(spark, [(i, s, r, x * 7, at) for i, s, r, x, at in rows])
    assert {r.txn_id: r.score for r in habits.detect_unusual_transfers(scaled, f"{scratch}/b").collect()} == scores
    assert habits.detect_unusual_transfers(scaled.where("false"), f"{scratch}/c").isEmpty()
