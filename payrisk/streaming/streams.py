"""Structured Streaming forms of screening, alert counting and balances.

Transfers arrive as files in a folder (any Structured Streaming file source;
a message bus source plugs in the same way). Every stream keeps its progress
and state in a checkpoint folder, so a stopped stream restarts from the last
committed batch without loss or duplicates, and its final result does not
depend on how arrivals were grouped into batches:

* :func:`start_alert_stream` - screening per arrival, append-only alert sink.
* :func:`start_repeat_offender_stream` - running alert count per sender.
* :func:`start_balance_stream` - running balance per account.
* :func:`start_payment_stream` - settle, post, screen and block per batch of
  requests, so a block made in one batch affects screening in the next.

Replays may arrive at any time, so the ids that a streaming ``dropDuplicates``
remembers never expire. Screening applies the rules first and remembers only
what raised an alert; balances need every transfer id.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrisk import schema as S
from payrisk.operators import ledger
from payrisk.operators.rules import DEFAULT_RULES, fire_rules, screening_input
from payrisk.sources.tables import conform
from payrisk.streaming.snapshots import batch_label, complete_batches, latest_rows, store_changes


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream source path for ``path``: the folder itself, or, for a
    single stored file, a one-name glob (the file source lists folders)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(hpath):
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def read_transfer_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Transfers arriving as parquet files under ``source``, with the declared schema."""
    reader = spark.readStream.schema(S.TRANSFERS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform(reader.parquet(stream_source(spark, source)), S.TRANSFERS)


def read_request_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Transfer requests arriving as parquet files under ``source``."""
    reader = spark.readStream.schema(S.TRANSFER_REQUESTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform(reader.parquet(stream_source(spark, source)), S.TRANSFER_REQUESTS)


def stream_alerts(transfers: DataFrame, a: DataFrame, pm: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Alerts for each distinct arriving transfer: stream-static joins, no
    other state than the ids of the alerts raised."""
    return fire_rules(screening_input(transfers, a, pm), rules).dropDuplicates(["fraud_id"])


def start_alert_stream(transfers: DataFrame, a: DataFrame, pm: DataFrame, sink: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append alerts to a parquet sink; the file sink's commit log makes the
    output exactly-once across restarts."""
    writer = (stream_alerts(transfers, a, pm).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(transfers.sparkSession):
        return writer.start()


def stream_repeat_offenders(transfers: DataFrame, a: DataFrame, pm: DataFrame) -> DataFrame:
    """Running count of alerts per sender from screening the arriving
    transfers; counts never expire, so there is no watermark."""
    hits = F.array_compact(F.array(*[F.when(r.condition(), F.lit(r.rule_no)) for r in DEFAULT_RULES]))
    alerted = (screening_input(transfers, a, pm)
               .select("txn_id", "sender_account_id", F.size(hits).alias("alerts"))
               .where(F.col("alerts") > 0).dropDuplicates(["txn_id"]))
    return alerted.groupBy("sender_account_id").agg(F.sum("alerts").alias("fraud_count"))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, on the executors' disks.

    The state holds every transfer id, so it outgrows any memory. With
    changelog checkpoints a batch uploads what it changed, not all of it.
    A stream that is resumed keeps the kind of store that it began with.
    """
    settings = {"providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                "rocksdb.changelogCheckpointing.enabled": "true", "rocksdb.boundedMemoryUsage": "true"}
    names = {f"spark.sql.streaming.stateStore.{name}": value for name, value in settings.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _keep_latest(rows: DataFrame, key: str, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that stores, batch by batch, the rows of a running aggregate that changed."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        store_changes(batch, sink, epoch_id, key)
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(rows.sparkSession):
        return writer.start()


OFFENDERS = "sender_account_id long, fraud_count long"
DELTAS = "account_id long, delta decimal(22,2)"


def start_repeat_offender_stream(transfers: DataFrame, a: DataFrame, pm: DataFrame, sink: str,
                                 checkpoint: str, more_than: int = 1,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep the senders above ``more_than`` alerts current under ``sink``, for
    :func:`repeat_offenders`. A batch writes the senders that it changed."""
    counts = stream_repeat_offenders(transfers, a, pm).where(F.col("fraud_count") > more_than)
    return _keep_latest(counts, "sender_account_id", sink, checkpoint, available_now)


def repeat_offenders(spark: SparkSession, sink: str) -> DataFrame:
    """``(sender_account_id, fraud_count)`` after the last complete batch."""
    return latest_rows(spark, sink, "sender_account_id", OFFENDERS)


def balance_deltas(transfers: DataFrame) -> DataFrame:
    """Running net movement per account over the distinct arriving transfers."""
    legs = transfers.dropDuplicates(["txn_id"]).select(F.explode(F.array(
        F.struct(F.col("sender_account_id").alias("account_id"), (-F.col("amount")).alias("delta")),
        F.struct(F.col("receiver_account_id").alias("account_id"), F.col("amount").alias("delta"))
    )).alias("leg")).select("leg.*")
    return legs.groupBy("account_id").agg(F.sum("delta").cast("decimal(22,2)").alias("delta"))


def current_balances(a: DataFrame, deltas: DataFrame) -> DataFrame:
    """``(account_id, balance)`` for every account: stored balance plus its net movement."""
    return (a.select("account_id", "balance").join(deltas, "account_id", "left")
            .select("account_id", (F.col("balance").cast("decimal(22,2)")
                                   + F.coalesce(F.col("delta"), F.lit(0))).cast("decimal(22,2)")
                    .alias("balance")))


def start_balance_stream(transfers: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep what accounts gained and lost current under ``sink``, for
    :func:`balances`. A batch writes the accounts that it changed."""
    return _keep_latest(balance_deltas(transfers), "account_id", sink, checkpoint, available_now)


def balances(a: DataFrame, sink: str) -> DataFrame:
    """``(account_id, balance)`` of every account after the last complete batch."""
    return current_balances(a, latest_rows(a.sparkSession, sink, "account_id", DELTAS))


def start_payment_stream(requests: DataFrame, a: DataFrame, pm: DataFrame, t: DataFrame,
                         f: DataFrame, out_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Run :func:`payrisk.operators.ledger.process_payments` on each arriving
    batch of requests. Each batch starts from the accounts and the standing
    alerts that the previous one wrote, so blocks made in one batch affect the
    next; the history is read for the first batch only. A replayed epoch
    overwrites its own outputs.
    """
    spark = requests.sparkSession

    def run_batch(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id:
            last = f"batch_id={batch_label(epoch_id - 1)}"
            accounts, standing = (spark.read.parquet(f"{out_root}/{table}/{last}") for table in ("accounts", "standing_alerts"))
        else:
            accounts, standing = a, ledger.opening_alerts(t, f)
        ledger.process_payments(batch, accounts, pm, standing, out_root, batch_label(epoch_id))

    writer = (requests.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(run_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_accounts(spark: SparkSession, out_root: str) -> DataFrame:
    """The account snapshot written by the last committed epoch."""
    batches = complete_batches(spark, f"{out_root}/accounts")
    return ledger.declared_balances(spark.read.parquet(f"{out_root}/accounts/batch_id={batch_label(batches[-1])}"))


# Schema of the alert sink.
ALERT_SCHEMA = ("fraud_id long, txn_id long, rule_no int, reason string, "
                "fraud_time timestamp_ntz, case_status string")


STREAM_BALANCES_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
     legs AS (SELECT sender_account_id AS account_id, -amount AS v FROM t
              UNION ALL SELECT receiver_account_id, amount FROM t),
     d AS (SELECT account_id, SUM(v) AS delta FROM legs GROUP BY 1)
SELECT a.account_id, CAST(a.balance + COALESCE(d.delta, 0) AS DECIMAL(22,2)) AS balance
FROM accounts a LEFT JOIN d ON d.account_id = a.account_id
"""

STREAM_REPEAT_OFFENDERS_SQL = """
WITH x AS (SELECT DISTINCT t.txn_id, t.sender_account_id, t.amount, pm.method_type, pm.payment_status,
                           a.account_status
           FROM transfers t JOIN payment_methods pm ON pm.payment_id = t.payment_id
                            JOIN accounts a ON a.account_id = t.sender_account_id),
     n AS (SELECT sender_account_id,
                  CAST(method_type = 'UPI' AND amount > 100000 AS INTEGER)
                  + CAST(method_type IN ('CREDIT_CARD', 'DEBIT_CARD') AND amount > 1000000 AS INTEGER)
                  + CAST(method_type = 'NET_BANKING' AND amount > 1800000 AS INTEGER)
                  + CAST(method_type = 'WALLET' AND amount > 10000 AS INTEGER)
                  + COALESCE(CAST(account_status = 'BLOCKED' AS INTEGER), 0)
                  + COALESCE(CAST(payment_status = 'INACTIVE' AS INTEGER), 0) AS k
           FROM x)
SELECT sender_account_id, SUM(k) AS fraud_count FROM n GROUP BY 1 HAVING SUM(k) > 1
"""
