"""Typed loads, defaults, the clean ledger and restartable writes."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest

from payrisk import schema as S
from payrisk.sources.tables import Tables, conform, load_report, read_table

from helpers import as_bag


def test_defaults_fill_only_absent_columns(spark, scratch):
    # Made-up account rows: one stored file lacks the status column entirely,
    # the other stores an explicit NULL and an empty string.
    spark.createDataFrame([(1, 1, Decimal("5.00"))], "account_id long, user_id long, balance decimal(12,2)") \
        .write.parquet(os.path.join(scratch, "a", "accounts.parquet"))
    spark.createDataFrame([(1, 1, Decimal("5.00"), None), (2, 1, None, "")], S.ACCOUNTS) \
        .write.parquet(os.path.join(scratch, "b", "accounts.parquet"))
    absent = read_table(spark, os.path.join(scratch, "a"), "accounts").collect()
    explicit = read_table(spark, os.path.join(scratch, "b"), "accounts").orderBy("account_id").collect()
    assert absent[0]["account_status"] == "ACTIVE"
    assert [r["account_status"] for r in explicit] == [None, None]


def _tables(spark):
    users = spark.createDataFrame([(1, "A", "", None)], S.USERS)
    accounts = spark.createDataFrame([(10, 1, Decimal("100.00"), "ACTIVE"),
                                      (11, 1, None, "BLOCKED")], S.ACCOUNTS)
    methods = spark.createDataFrame([(5, 1, "UPI", "ACTIVE")], S.PAYMENT_METHODS)
    day = datetime(2024, 1, 2, 3, 4, 5)
    transfers = spark.createDataFrame([
        (1, 10, 11, 5, Decimal("1.00"), "SUCCESS", day),
        (1, 10, 11, 5, Decimal("1.00"), "SUCCESS", day),      # replay
        (2, 99, 11, 5, Decimal("2.00"), "success", None),     # unknown sender
        (3, 10, 98, 5, Decimal("3.00"), None, day),           # unknown receiver
        (4, 10, 11, 7, Decimal("4.00"), "SUCCESS", day),      # unknown method
        (5, 11, 10, 5, Decimal("-5.00"), "SUCCESS", None),    # negative amounts are kept
    ], S.TRANSFERS)
    alerts = spark.createDataFrame([(101, 1, "UPI > 1 Lakh ", None, None),
                                    (101, 1, "UPI > 1 Lakh ", None, None)], S.FRAUD_LOG)
    return Tables(users, accounts, methods, transfers, alerts)


def test_load_report_counts_rows_and_null_texts(spark):
    raw = _tables(spark)
    loaded = Tables(*[conform(getattr(raw, n), S.SCHEMAS[n]) for n in S.LEDGER_TABLES])
    report = {r["table_name"]: (r["row_count"], r["amount_total"], r["null_texts"])
              for r in load_report(loaded).collect()}
    assert report["users"] == (1, None, 2)
    assert report["transfers"] == (6, Decimal("6.00"), 1)
    assert report["fraud_log"] == (2, None, 2)


@pytest.mark.parametrize("name", sorted(S.SCHEMAS))
@pytest.mark.parametrize("narrow_first", [True, False])
def test_files_that_differ_in_columns_lose_nothing(spark, odd_dir, tmp_path, name, narrow_first):
    # The stored rows in two files, one of which has only the key column.
    stored = read_table(spark, odd_dir, name)
    narrow = stored.select(stored.columns[0])
    for part in (narrow, stored) if narrow_first else (stored, narrow):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
    got = read_table(spark, str(tmp_path), name)
    assert got.schema == stored.schema
    empty = [(r[0], *[None] * (len(stored.columns) - 1)) for r in narrow.collect()]
    assert as_bag(got.collect()) == as_bag([*stored.collect(), *empty])
