"""Integrity checks of the ledger tables against their declared constraints.

Parquet has no NOT NULL, CHECK, PRIMARY KEY or FOREIGN KEY enforcement, so
breaches are reported as rows ``(table_name, row_key, rule)``:

* :func:`row_violations` - column rules, one scan per table: every failing
  rule of a row is emitted by one ``explode`` over an array of rule names.
* :func:`key_violations` - duplicate and NULL primary keys and orphan foreign
  keys. One aggregation counts how often each id is stored and notes which
  columns refer to it; only ids that break a rule meet the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from payrisk import schema as S
from payrisk.session import ensure_checkpoint_dir
from payrisk.sources.tables import Tables

VIOLATION_COLUMNS = ("table_name", "row_key", "rule")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_violations(tables: Tables) -> DataFrame:
    """Rows breaking NOT NULL, ``balance >= 0`` or a text length limit (UTF-8
    bytes, as stored). Replayed rows report once; keys are left to
    :func:`key_violations`."""
    parts = []
    for name in S.LEDGER_TABLES:
        df = getattr(tables, name)
        key = df.columns[0]
        checks = []
        for column in S.NOT_NULL.get(name, ()):
            value = F.col(column)
            missing = value.isNull()
            if isinstance(df.schema[column].dataType, StringType):
                missing = missing | (value == "")
            checks.append(F.when(missing, F.lit(f"not_null:{column}")))
        if name == "accounts":
            checks.append(F.when(F.col("balance") < 0, F.lit("check:balance")))
        for (table, column), limit in S.TEXT_LIMITS.items():
            if table == name:
                checks.append(F.when(F.octet_length(F.col(column)) > limit,
                                     F.lit(f"length:{column}")))
        parts.append(df.select(
            F.lit(name).alias("table_name"), F.col(key).cast("long").alias("row_key"),
            F.explode(F.array_compact(F.array(*checks))).alias("rule")))
    return _union(parts).distinct()


def _key_breaches(tables: Tables) -> DataFrame:
    """``(target, id, stored, referring)``: ids that the table ``target`` stores
    more than once, or not at all although others refer to them.

    ``target`` numbers the tables as in ``PRIMARY_KEYS``, and ``referring`` has
    the bit of each foreign key (as in ``FOREIGN_KEYS``) that holds the id.
    """
    targets = list(S.PRIMARY_KEYS)

    def ids(table: str, column: str, target: str, stored: int, referring: int) -> DataFrame:
        return getattr(tables, table).where(F.col(column).isNotNull()).select(
            F.lit(targets.index(target)).alias("target"), F.col(column).alias("id"),
            F.lit(stored).alias("stored"), F.lit(referring).alias("referring"))
    keys = [ids(name, key, name, 1, 0) for name, key in S.PRIMARY_KEYS.items()]
    references = [ids(name, column, target, 0, 1 << k) for k, (name, column, target) in enumerate(S.FOREIGN_KEYS)]
    return (_union(keys + references).groupBy("target", "id")
            .agg(F.sum("stored").alias("stored"), F.bit_or("referring").alias("referring")).where("stored <> 1"))


def key_violations(tables: Tables) -> DataFrame:
    """Duplicate or NULL primary keys and orphan foreign keys."""
    ensure_checkpoint_dir(tables.users.sparkSession)
    # Few ids are left, and several reports below start from them.
    breaches = _key_breaches(tables).checkpoint()
    parts = []
    for k, (name, key) in enumerate(S.PRIMARY_KEYS.items()):
        dup = (breaches.where((F.col("target") == k) & (F.col("stored") > 1))
               .select(F.lit(name).alias("table_name"), F.col("id").alias("row_key"),
                       F.lit("duplicate_key").alias("rule")))
        nulls = (getattr(tables, name).where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 0)
                 .select(F.lit(name).alias("table_name"), F.lit(None).cast("long").alias("row_key"),
                         F.lit("null_key").alias("rule")))
        parts += [dup, nulls]
    for k, (name, column, _) in enumerate(S.FOREIGN_KEYS):
        own_key = S.PRIMARY_KEYS[name]
        unknown = (breaches.where((F.col("stored") == 0) & (F.col("referring").bitwiseAND(F.lit(1 << k)) != 0))
                   .select(F.col("id").alias(column)))
        orphans = (getattr(tables, name).select(own_key, column).join(unknown, column)
                   .select(F.lit(name).alias("table_name"), F.col(own_key).alias("row_key"),
                           F.lit(f"orphan:{column}").alias("rule")))
        parts.append(orphans)
    return _union(parts).distinct()


ROW_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'payment_methods' AS table_name, payment_id AS row_key, 'not_null:user_id' AS rule FROM payment_methods WHERE user_id IS NULL
  UNION ALL SELECT 'payment_methods', payment_id, 'not_null:method_type' FROM payment_methods WHERE method_type IS NULL OR method_type = ''
  UNION ALL SELECT 'transfers', txn_id, 'not_null:sender_account_id' FROM transfers WHERE sender_account_id IS NULL
  UNION ALL SELECT 'transfers', txn_id, 'not_null:receiver_account_id' FROM transfers WHERE receiver_account_id IS NULL
  UNION ALL SELECT 'transfers', txn_id, 'not_null:payment_id' FROM transfers WHERE payment_id IS NULL
  UNION ALL SELECT 'transfers', txn_id, 'not_null:amount' FROM transfers WHERE amount IS NULL
  UNION ALL SELECT 'fraud_log', fraud_id, 'not_null:txn_id' FROM fraud_log WHERE txn_id IS NULL
  UNION ALL SELECT 'accounts', account_id, 'check:balance' FROM accounts WHERE balance < 0
  UNION ALL SELECT 'users', user_id, 'length:name' FROM users WHERE octet_length(encode(name)) > 50
  UNION ALL SELECT 'users', user_id, 'length:email' FROM users WHERE octet_length(encode(email)) > 100
  UNION ALL SELECT 'users', user_id, 'length:mobile' FROM users WHERE octet_length(encode(mobile)) > 15
  UNION ALL SELECT 'accounts', account_id, 'length:account_status' FROM accounts WHERE octet_length(encode(account_status)) > 20
  UNION ALL SELECT 'payment_methods', payment_id, 'length:method_type' FROM payment_methods WHERE octet_length(encode(method_type)) > 20
  UNION ALL SELECT 'payment_methods', payment_id, 'length:payment_status' FROM payment_methods WHERE octet_length(encode(payment_status)) > 20
  UNION ALL SELECT 'transfers', txn_id, 'length:txn_status' FROM transfers WHERE octet_length(encode(txn_status)) > 20
  UNION ALL SELECT 'fraud_log', fraud_id, 'length:reason' FROM fraud_log WHERE octet_length(encode(reason)) > 100
  UNION ALL SELECT 'fraud_log', fraud_id, 'length:case_status' FROM fraud_log WHERE octet_length(encode(case_status)) > 20
)
SELECT DISTINCT table_name, CAST(row_key AS BIGINT) AS row_key, rule FROM v
"""


KEY_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'users' AS table_name, user_id AS row_key, 'duplicate_key' AS rule FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'accounts', account_id, 'duplicate_key' FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'payment_methods', payment_id, 'duplicate_key' FROM payment_methods WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'transfers', txn_id, 'duplicate_key' FROM transfers WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'fraud_log', fraud_id, 'duplicate_key' FROM fraud_log WHERE fraud_id IS NOT NULL GROUP BY fraud_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'users', NULL, 'null_key' FROM users WHERE user_id IS NULL HAVING COUNT(*) > 0
  UNION ALL SELECT 'accounts', NULL, 'null_key' FROM accounts WHERE account_id IS NULL HAVING COUNT(*) > 0
  UNION ALL SELECT 'payment_methods', NULL, 'null_key' FROM payment_methods WHERE payment_id IS NULL HAVING COUNT(*) > 0
  UNION ALL SELECT 'transfers', NULL, 'null_key' FROM transfers WHERE txn_id IS NULL HAVING COUNT(*) > 0
  UNION ALL SELECT 'fraud_log', NULL, 'null_key' FROM fraud_log WHERE fraud_id IS NULL HAVING COUNT(*) > 0
  UNION ALL SELECT 'accounts', account_id, 'orphan:user_id' FROM accounts x WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = x.user_id)
  UNION ALL SELECT 'payment_methods', payment_id, 'orphan:user_id' FROM payment_methods x WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = x.user_id)
  UNION ALL SELECT 'transfers', txn_id, 'orphan:sender_account_id' FROM transfers x WHERE sender_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = x.sender_account_id)
  UNION ALL SELECT 'transfers', txn_id, 'orphan:receiver_account_id' FROM transfers x WHERE receiver_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = x.receiver_account_id)
  UNION ALL SELECT 'transfers', txn_id, 'orphan:payment_id' FROM transfers x WHERE payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_methods p WHERE p.payment_id = x.payment_id)
  UNION ALL SELECT 'fraud_log', fraud_id, 'orphan:txn_id' FROM fraud_log x WHERE txn_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM transfers t WHERE t.txn_id = x.txn_id)
)
SELECT DISTINCT table_name, CAST(row_key AS BIGINT) AS row_key, rule FROM v
"""
