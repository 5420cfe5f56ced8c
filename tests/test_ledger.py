"""Settlement, posting and blocking against a serial model and edge cases."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payrisk import schema as S
from payrisk.operators.ordering import number_rows, running_sums, with_previous

M = Decimal("0.01")


def serial(requests, balances, methods):
    """The plain one-request-at-a-time model the settlement must equal."""
    bal = dict(balances)
    out = {}
    for rid, s, r, amt, pid in sorted(requests):
        if s is None or s not in bal:
            out[rid] = "UNKNOWN_SENDER"
        elif amt is None or amt < 0:
            out[rid] = "INVALID_AMOUNT"
        elif r is None or r not in bal:
            out[rid] = "UNKNOWN_RECEIVER"
        elif pid is None or pid not in methods:
            out[rid] = "UNKNOWN_METHOD"
        elif bal[s] is not None and bal[s] < amt:
            out[rid] = "INSUFFICIENT_BALANCE"
        else:
            out[rid] = "SUCCESS"
            if s != r:
                if bal[s] is not None:
                    bal[s] -= amt
                if bal[r] is not None:
                    bal[r] += amt
    return out, bal


def frames(spark, requests, balances, methods):
    reqs = spark.createDataFrame(
        [(rid, s, r, amt, pid, datetime(2024, 4, 1)) for rid, s, r, amt, pid in requests],
        S.TRANSFER_REQUESTS)
    accs = spark.createDataFrame([(k, 1, v, "ACTIVE") for k, v in balances.items()], S.ACCOUNTS)
    pms = spark.createDataFrame([(p, 1, "UPI", "ACTIVE") for p in methods], S.PAYMENT_METHODS)
    return reqs, accs, pms


amounts = st.decimals(min_value=Decimal("0.00"), max_value=Decimal("120.00"), places=2)
request = st.tuples(st.integers(1, 5), st.integers(1, 5), amounts)


def test_running_sums_go_on_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice((1, 1, 1, 2, 3, 9)), k, rng.randint(-5, 9), "kept") for k in range(1000)]
    for partitions in (1, 7, 40):
        frame = spark.createDataFrame(rows, "g long, k long, v long, note string")
        got = {(r.g, r.k): (r.v, r.note) for r in running_sums(frame, "g", ["k"], ["v"], partitions).collect()}
        assert got == {(g, k): (sum(v for h, j, v, _ in rows if h == g and j < k), "kept") for g, k, _, _ in rows}


@pytest.mark.parametrize("partitions", [1, 5, 60])
def test_previous_rows_across_partitions_and_replays(spark, partitions):
    # Group 1 fills many partitions, and some partitions hold fewer rows than there are steps; every third row is stored twice.
    rows = [(k, 1 if k % 7 else k, Decimal(k), None if k % 5 == 0 else f"v{k}") for k in range(70)]
    frame = spark.createDataFrame(rows + rows[::3] + rows[::3], "id long, g long, amount decimal(12,2), v string").repartition(4)
    one = with_previous(frame, "g", [F.col("id")], ["v"], key="id", partitions=partitions).collect()
    before = {}
    want = []
    for k, g, amount, v in sorted(rows):
        want.append((k, g, amount, v, before.get(g)))
        before[g] = v
    assert sorted(map(tuple, one)) == want
    two = with_previous(frame.select("id", "v"), None, [F.col("id")], ["v", "id"], key="id", steps=2, partitions=partitions)
    got = {r.id: [r[f"prev{k}_{c}"] for k in (1, 2) for c in ("v", "id")] for r in two.collect()}
    assert got == {k: [x for j in (k - 1, k - 2) for x in ((rows[j][3], j) if j >= 0 else (None, None))] for k in range(70)}
    assert with_previous(frame.where("false"), "g", [F.col("id")], ["v"], key="id").count() == 0


def test_numbering_splits_a_hot_key_and_stays_dense(spark):
    rows = [(i, 1 if i % 3 else i % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, grp long")
    numbered = number_rows(df, [df.grp.asc(), df.id.asc()], partitions=6)
    got = [(r["grp"], r["id"], r["_ord"]) for r in numbered.frame.collect()]
    assert numbered.count == 3000
    assert sorted(o for _, _, o in got) == list(range(3000))
    assert [o for _, _, o in sorted(got)] == list(range(3000))


def test_rank_slice_is_exact_and_falls_back(spark):
    from payrisk.operators.ordering import ORD, rank_slice

    # Made-up amounts with a third of the rows on one repeated value.
    rows = [(i, 500 if i % 3 == 0 else (i * 37) % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long")
    order = [df.v.asc(), df.id.asc()]
    truth = sorted(rows, key=lambda r: (r[1], r[0]))
    near = rank_slice(df, "v", order, lambda n: [n // 2], 0.5, accuracy=100)
    assert near.low is not None and near.frame.count() < 3000
    got = {r["_ord"]: r["id"] for r in near.frame.collect()}
    assert got[1500] == truth[1500][0]
    # Targets far from the approximate fraction force numbering of every row.
    far = rank_slice(df, "v", order, lambda n: [0, n - 1], 0.5, accuracy=100)
    assert far.low is None
    ords = {r["_ord"]: r["id"] for r in far.frame.collect()}
    assert ords[0] == truth[0][0] and ords[2999] == truth[2999][0] and ORD == "_ord"
