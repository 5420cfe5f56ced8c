"""Typed scans of the ledger tables.

Each table is read with its declared schema: nothing is inferred, ids are
bigint, money is decimal(12,2) and times are timestamps without zone. A
column absent from the files takes its declared default ('ACTIVE' for
account_status, 'Pending' for case_status); an explicit NULL stays NULL. Empty
strings are read as NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from payrisk import schema as S


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, declared: StructType, defaults: dict | None = None) -> DataFrame:
    """Project ``df`` onto ``declared``: cast each column, fill absent ones.

    An absent column becomes its default, or NULL without one. Strings that are
    empty become NULL.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in declared.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
        elif field.name in defaults:
            c = F.lit(defaults[field.name]).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, StringType):
            c = F.nullif(c, F.lit(""))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _stored(spark: SparkSession, path: str, column: str) -> bool:
    """Whether any file under ``path`` has ``column``. Mostly, the first one looked at does."""
    return any(column in spark.read.option("mergeSchema", merged).parquet(path).columns for merged in (False, True))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema and defaults.

    Files may differ in columns: each file gives what it holds, and NULL for
    the rest. A default applies only if no file holds the column.
    """
    declared, path = S.SCHEMAS[name], table_path(root, name)
    defaults = {column: value for column, value in S.DEFAULTS.get(name, {}).items() if not _stored(spark, path, column)}
    return conform(spark.read.schema(declared).parquet(path).drop(*defaults), declared, defaults)


@dataclass(frozen=True)
class Tables:
    """The ledger tables as DataFrames; ``transfer_requests`` may be absent."""

    users: DataFrame
    accounts: DataFrame
    payment_methods: DataFrame
    transfers: DataFrame
    fraud_log: DataFrame
    transfer_requests: DataFrame | None = None


class StoredTables:
    """The tables stored under ``root``; each is looked up when it is first used."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in S.SCHEMAS:
            raise AttributeError(name)
        table = read_table(self._spark, self._root, name)
        setattr(self, name, table)
        return table


def read_tables(spark: SparkSession, root: str) -> StoredTables:
    """The five ledger tables and the request batch under ``root``."""
    return StoredTables(spark, root)


def load_report(tables: Tables | StoredTables) -> DataFrame:
    """One row per ledger table: stored rows, money total and NULL text cells.

    ``row_count`` counts every stored row, replays included. ``amount_total``
    sums balance (accounts) or amount (transfers) and is NULL for the other
    tables. ``null_texts`` counts string cells that are NULL once empty
    strings are read as NULL. Each table is scanned once.
    """
    money_col = {"accounts": "balance", "transfers": "amount"}
    parts = []
    for name in S.LEDGER_TABLES:
        df = getattr(tables, name)
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        null_cells = sum((F.col(c).isNull().cast("long") for c in texts), F.lit(0).cast("long"))
        money = (F.sum(money_col[name]) if name in money_col
                 else F.lit(None)).cast("decimal(22,2)")
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            money.alias("amount_total"),
            F.sum(null_cells).cast("long").alias("null_texts"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_count", "amount_total",
                      F.coalesce("null_texts", F.lit(0).cast("long")).alias("null_texts"))


LOAD_TABLES_SQL = """
SELECT 'users' AS table_name, COUNT(*) AS row_count, CAST(NULL AS DECIMAL(22,2)) AS amount_total,
       COUNT(*) FILTER (WHERE NULLIF(name, '') IS NULL) + COUNT(*) FILTER (WHERE NULLIF(email, '') IS NULL)
       + COUNT(*) FILTER (WHERE NULLIF(mobile, '') IS NULL) AS null_texts FROM users
UNION ALL
SELECT 'accounts', COUNT(*), CAST(SUM(balance) AS DECIMAL(22,2)),
       COUNT(*) FILTER (WHERE NULLIF(account_status, '') IS NULL) FROM accounts
UNION ALL
SELECT 'payment_methods', COUNT(*), NULL,
       COUNT(*) FILTER (WHERE NULLIF(method_type, '') IS NULL)
       + COUNT(*) FILTER (WHERE NULLIF(payment_status, '') IS NULL) FROM payment_methods
UNION ALL
SELECT 'transfers', COUNT(*), CAST(SUM(amount) AS DECIMAL(22,2)),
       COUNT(*) FILTER (WHERE NULLIF(txn_status, '') IS NULL) FROM transfers
UNION ALL
SELECT 'fraud_log', COUNT(*), NULL,
       COUNT(*) FILTER (WHERE NULLIF(reason, '') IS NULL)
       + COUNT(*) FILTER (WHERE NULLIF(case_status, '') IS NULL) FROM fraud_log
"""
