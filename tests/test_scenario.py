"""Reports over a small made-up ledger, against answers derived by hand.

Asha makes six small payments to six accounts, Bela empties an account with
one large alerted payment, and Chen pays with a method that Asha owns.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from payrisk import schema as S
from payrisk.plans import  network, profile


def d(value):
    return Decimal(value).quantize(Decimal("0.01"))


def at(day, hour, minute=0):
    return datetime(2024, 5, day, hour, minute)


@pytest.fixture(scope="module")
def x(spark):
    people = [(10, "Asha"), (20, "Bela"), (30, "Chen"), (40, "Dora")]
    accounts = [(1, 10, "500"), (2, 20, "0"), (3, 30, "9000000"), (4, 20, "70"), (5, 30, "10"), (6, 30, "10"), (7, 30, "10")]
    methods = [(11, 10, "UPI"), (12, 10, "WALLET"), (13, 10, "CREDIT_CARD"), (21, 20, "UPI"),
               (31, 30, "NET_BANKING"), (32, 30, "UPI"), (33, 30, "WALLET")]
    transfers = [(1, 1, 2, 11, "50", at(6, 9)), (2, 1, 3, 11, "50", at(6, 9, 10)), (3, 1, 4, 11, "50", at(6, 10)),
                 (4, 1, 5, 11, "60", at(6, 11)), (5, 1, 6, 12, "50", at(6, 12)), (6, 1, 7, 12, "70", at(6, 13)),
                 (7, 2, 1, 21, "150000", at(7, 9)), (8, 3, 2, 13, "20", at(7, 10))]
    found = [(700, 7, "UPI > 1 Lakh", at(7, 9), "Pending"), (800, 8, "Inactive payment method", at(7, 10), "Pending")]
    return {
        "u": spark.createDataFrame([(i, name, None, None) for i, name in people], S.USERS),
        "a": spark.createDataFrame([(i, u, d(b), "ACTIVE") for i, u, b in accounts], S.ACCOUNTS),
        "pm": spark.createDataFrame([(i, u, kind, "ACTIVE") for i, u, kind in methods], S.PAYMENT_METHODS),
        "t": spark.createDataFrame([(i, s, r, p, d(v), "SUCCESS", when) for i, s, r, p, v, when in transfers], S.TRANSFERS),
        "f": spark.createDataFrame(found, S.FRAUD_LOG),
    }


def test_both_owners_of_each_transfer(x):
    got = {r.txn_id: (r.sender, r.receiver) for r in network.transfer_parties(x["t"], x["a"], x["u"]).collect()}
    assert len(got) == 8 and got[1] == ("Asha", "Bela") and got[8] == ("Chen", "Bela")


def test_risk_profile(x):
    got = {r.sender_account_id: tuple(r)[1:6] for r in profile.sender_risk_profile(x["t"], x["f"]).collect()}
    assert got == {1: (6, d(330), 6, 0, 6), 2: (1, d(150000), 1, 1, 5), 3: (1, d(20), 1, 1, 4)}


def test_pair_counts(x):
    assert sorted(map(tuple, network.circular_transfers(x["t"], expand=False).collect())) == [(1, 2, 1), (2, 1, 1)]
