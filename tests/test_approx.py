"""Approximate statistics stay within their stated error against exact answers."""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd

from payrisk import jobs
from payrisk.plans.profile import approx_distinct_receivers
from payrisk import schema as S


def test_fan_out_estimate_is_exact_when_small_and_close_otherwise(spark, odd_dir):
    got = {r["sender_account_id"]: r["receivers_estimate"]
           for r in jobs.approx_distinct_receivers(spark, odd_dir).collect()}
    t = pd.read_parquet(os.path.join(odd_dir, "transfers.parquet"))
    exact = t.groupby("sender_account_id")["receiver_account_id"].nunique().to_dict()
    assert set(got) == set(exact)
    for sender, d in exact.items():
        if d <= 10:
            assert got[sender] == d
        else:
            assert abs(got[sender] - d) <= 0.05 * d


def test_fan_out_of_a_very_busy_sender(spark):
    # One made-up sender pays 5,000 distinct receivers, another pays 3.
    rows = [(i, 1, 1000 + i, 1, Decimal("1.00"), "SUCCESS", None) for i in range(5000)]
    rows += [(10_000 + i, 2, i % 3, 1, Decimal("1.00"), "SUCCESS", None) for i in range(30)]
    t = spark.createDataFrame(rows, S.TRANSFERS)
    got = {r["sender_account_id"]: r["receivers_estimate"] for r in approx_distinct_receivers(t).collect()}
    assert got[2] == 3 and abs(got[1] - 5000) <= 250


def test_approximate_median_rank_is_within_one_percent(spark, odd_dir):
    value = jobs.approx_median_amount(spark, odd_dir).collect()[0]["median_amount"]
    t = pd.read_parquet(os.path.join(odd_dir, "transfers.parquet")).drop_duplicates("txn_id")
    n = len(t)
    assert value in set(t["amount"])
    assert (t["amount"] < value).sum() <= 0.51 * n and (t["amount"] > value).sum() <= 0.51 * n
