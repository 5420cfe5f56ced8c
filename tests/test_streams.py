"""Streams equal their batch forms, whatever the batch boundaries, across a
stop and restart, with replays arriving late."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from payrisk import schema as S
from payrisk.plans.network import account_flows
from payrisk.sources.tables import read_tables
from payrisk.streaming import snapshots, streams

from helpers import as_bag


def _split(odd_dir: str, folder: str, parts: int) -> list[str]:
    """Write the stored transfers as ``parts`` arrival files, each later file
    also replaying a few rows of the first one."""
    table = pq.read_table(f"{odd_dir}/transfers.parquet")
    frame = table.to_pandas()
    chunks = [frame.iloc[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        if i:
            chunk = pd.concat([chunk, chunks[0].head(5)])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        paths.append(path)
    return paths


def _run_twice(spark, odd_dir, scratch, start):
    """Stream the first files, stop, deliver the rest, restart from the checkpoint."""
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = _split(odd_dir, staged, 4)
    for p in paths[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    start(streams.read_transfer_stream(spark, src, max_files=1)).awaitTermination()
    for p in paths[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    start(streams.read_transfer_stream(spark, src, max_files=1)).awaitTermination()


def test_balance_stream_equals_batch_posting(spark, odd_dir, scratch):
    x = read_tables(spark, odd_dir)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _run_twice(spark, odd_dir, scratch,
               lambda s: streams.start_balance_stream(s, sink, ckpt))
    flows = account_flows(x.transfers).selectExpr(
        "acc AS account_id", "total_credit - total_debit AS delta")
    expected = (x.accounts.join(flows, "account_id", "left")
                .selectExpr("account_id", "CAST(balance + COALESCE(delta, 0) AS DECIMAL(22,2))")
                .collect())
    got = streams.balances(x.accounts, sink).collect()
    assert as_bag(got) == as_bag(expected)
    assert len(got) == x.accounts.count()


def test_a_batch_writes_what_it_changed_and_readers_always_find_a_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "FOLD_EVERY", 3)
    schema, seen = "k long, v long", {}
    assert snapshots.latest_rows(spark, scratch, "k", schema).isEmpty()
    for epoch in range(8):
        changed = {epoch % 4: epoch, 9: -epoch}
        seen |= changed
        for _ in range(1 + (epoch in (2, 4))):                     # some batches run twice
            snapshots.store_changes(spark.createDataFrame(sorted(changed.items()), schema), scratch, epoch, "k")
        # A batch that stopped halfway has no mark and doesn't count.
        os.makedirs(os.path.join(scratch, "changes", f"batch_id={snapshots.batch_label(epoch + 1)}"), exist_ok=True)
        assert dict(map(tuple, snapshots.latest_rows(spark, scratch, "k", schema).collect())) == seen
    assert snapshots.complete_batches(spark, f"{scratch}/whole") == [2, 5]
    assert spark.read.parquet(f"{scratch}/changes/batch_id={snapshots.batch_label(7)}").count() == 2


def test_payment_stream_blocks_affect_the_next_batch(spark, scratch):
    # Made-up accounts and requests: account 1 raises two UPI-limit alerts in
    # the first batch, so its transfer in the second batch is screened as blocked.
    accounts = spark.createDataFrame([(1, 1, Decimal("1000000.00"), "ACTIVE"),
                                      (2, 2, Decimal("0.00"), "ACTIVE")], S.ACCOUNTS)
    methods = spark.createDataFrame([(7, 1, "UPI", "ACTIVE")], S.PAYMENT_METHODS)
    empty_t = spark.createDataFrame([], S.TRANSFERS)
    empty_f = spark.createDataFrame([], S.FRAUD_LOG)
    src = os.path.join(scratch, "requests")
    os.makedirs(src)
    batches = [[(1, 1, 2, Decimal("150000.00"), 7, datetime(2024, 4, 1, 9)),
                (2, 1, 2, Decimal("160000.00"), 7, datetime(2024, 4, 1, 10))],
               [(3, 1, 2, Decimal("10.00"), 7, datetime(2024, 4, 2, 9))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, S.TRANSFER_REQUESTS).coalesce(1).write.parquet(
            os.path.join(src, f"batch{i}"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    requests = streams.read_request_stream(spark, f"{src}/*", max_files=1)
    streams.start_payment_stream(requests, accounts, methods, empty_t, empty_f, out,
                                 ckpt).awaitTermination()
    final = {r["account_id"]: (r["balance"], r["account_status"])
             for r in streams.latest_accounts(spark, out).collect()}
    assert final == {1: (Decimal("689990.00"), "BLOCKED"), 2: (Decimal("310010.00"), "ACTIVE")}
    reasons = sorted((r["txn_id"], r["reason"]) for r in spark.read.parquet(f"{out}/fraud_log").collect())
    assert reasons == [(1, "UPI > 1 Lakh"), (2, "UPI > 1 Lakh"), (3, "Blocked account used")]


def test_payment_stream_keeps_a_balance_above_the_declared_type(spark, scratch):
    most = Decimal("9999999999.99")
    accounts = spark.createDataFrame([(1, 1, Decimal(5), "ACTIVE"), (2, 2, most, "ACTIVE")], S.ACCOUNTS)
    methods = spark.createDataFrame([(7, 1, "UPI", "ACTIVE")], S.PAYMENT_METHODS)
    spark.createDataFrame([(1, 1, 2, Decimal(5), 7, None)], S.TRANSFER_REQUESTS).write.parquet(f"{scratch}/requests")
    requests = streams.read_request_stream(spark, f"{scratch}/requests")
    streams.start_payment_stream(requests, accounts, methods, spark.createDataFrame([], S.TRANSFERS), spark.createDataFrame([], S.FRAUD_LOG),
                                 f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert {r.account_id: r.balance for r in streams.latest_accounts(spark, f"{scratch}/out").collect()} == {1: 0, 2: most + 5}
