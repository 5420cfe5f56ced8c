"""A ledger prepared for many reports: transfers and alerts stored in buckets by ``txn_id``.

Most reports first remove replays and then join alerts to their transfers,
which shuffles the whole ledger each time. In buckets, the rows of a transfer
and its alerts already lie together, so the reports that read them need no
shuffle before that join. The reports themselves don't change: they take the
tables that :func:`open_prepared` returns.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk import schema as S
from payrisk.functions.facts import distinct_alerts, distinct_transfers
from payrisk.sources.tables import StoredTables, Tables

FACTS = {"transfers": distinct_transfers, "fraud_log": distinct_alerts}


def prepare_ledger(tables: Tables | StoredTables, folder: str, buckets: int | None = None) -> DataFrame:
    """Write transfers and alerts without replays to ``folder``, in ``buckets`` by ``txn_id``.

    Without a number, there is one bucket per shuffle partition, so that a
    bucket is as large as a task's share of a shuffle. Returns the rows written per table.
    """
    spark = tables.transfers.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for table, distinct in FACTS.items():
        # One task per bucket, so that each bucket is one file.
        rows = distinct(getattr(tables, table)).repartition(buckets, "txn_id")
        spark.sql(f"DROP TABLE IF EXISTS {_name(folder, table)}")
        rows.write.mode("overwrite").bucketBy(buckets, "txn_id").sortBy("txn_id").option("path", f"{folder}/{table}").saveAsTable(_name(folder, table))
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(f"{folder}/layout")
    stored = open_prepared(spark, folder)
    return stored["transfers"].agg(F.lit("transfers").alias("table_name"), F.count("*").alias("row_count")).unionByName(
        stored["fraud_log"].agg(F.lit("fraud_log").alias("table_name"), F.count("*").alias("row_count")))


def _name(folder: str, table: str) -> str:
    return f"prepared_{table}_{sha256(folder.encode()).hexdigest()[:16]}"


def open_prepared(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The transfers and alerts that were prepared in ``folder``, by this session or an earlier one."""
    buckets = spark.read.parquet(f"{folder}/layout").first().buckets
    for table in FACTS:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.SCHEMAS[table])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_name(folder, table)} ({columns}) USING parquet "
                  f"CLUSTERED BY (txn_id) SORTED BY (txn_id) INTO {buckets} BUCKETS LOCATION '{folder}/{table}'")
    return {table: spark.table(_name(folder, table)) for table in FACTS}


PREPARE_LEDGER_SQL = """
SELECT 'transfers' AS table_name, COUNT(*) AS row_count FROM (SELECT DISTINCT * FROM transfers)
UNION ALL SELECT 'fraud_log', COUNT(*) FROM (SELECT DISTINCT * FROM fraud_log)
"""
