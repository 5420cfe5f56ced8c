"""Declared schemas, text limits and business constants of the ledger."""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(12, 2)

USERS = StructType([
    StructField("user_id", LongType(), False),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("mobile", StringType()),
])

ACCOUNTS = StructType([
    StructField("account_id", LongType(), False),
    StructField("user_id", LongType()),
    StructField("balance", MONEY),
    StructField("account_status", StringType()),
])

PAYMENT_METHODS = StructType([
    StructField("payment_id", LongType(), False),
    StructField("user_id", LongType(), False),
    StructField("method_type", StringType(), False),
    StructField("payment_status", StringType()),
])

TRANSFERS = StructType([
    StructField("txn_id", LongType(), False),
    StructField("sender_account_id", LongType(), False),
    StructField("receiver_account_id", LongType(), False),
    StructField("payment_id", LongType(), False),
    StructField("amount", MONEY, False),
    StructField("txn_status", StringType()),
    StructField("txn_time", TimestampNTZType()),
])

FRAUD_LOG = StructType([
    StructField("fraud_id", LongType(), False),
    StructField("txn_id", LongType(), False),
    StructField("reason", StringType()),
    StructField("fraud_time", TimestampNTZType()),
    StructField("case_status", StringType()),
])

TRANSFER_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("sender_account_id", LongType()),
    StructField("receiver_account_id", LongType()),
    StructField("amount", MONEY),
    StructField("payment_id", LongType()),
    StructField("request_time", TimestampNTZType()),
])

# Stored table name -> declared schema.
SCHEMAS = {
    "users": USERS,
    "accounts": ACCOUNTS,
    "payment_methods": PAYMENT_METHODS,
    "transfers": TRANSFERS,
    "fraud_log": FRAUD_LOG,
    "transfer_requests": TRANSFER_REQUESTS,
}

# The five ledger tables, in load order.
LEDGER_TABLES = ("users", "accounts", "payment_methods", "transfers", "fraud_log")

# Defaults that fill a column absent from the stored files.
DEFAULTS = {
    "accounts": {"account_status": "ACTIVE"},
    "fraud_log": {"case_status": "Pending"},
}

# Maximum text length in UTF-8 bytes, per (table, column).
TEXT_LIMITS = {
    ("users", "name"): 50,
    ("users", "email"): 100,
    ("users", "mobile"): 15,
    ("accounts", "account_status"): 20,
    ("payment_methods", "method_type"): 20,
    ("payment_methods", "payment_status"): 20,
    ("transfers", "txn_status"): 20,
    ("fraud_log", "reason"): 100,
    ("fraud_log", "case_status"): 20,
}

# Non-key columns that must not be NULL (or empty), per table.
NOT_NULL = {
    "payment_methods": ("user_id", "method_type"),
    "transfers": ("sender_account_id", "receiver_account_id", "payment_id", "amount"),
    "fraud_log": ("txn_id",),
}

# Primary key of each ledger table.
PRIMARY_KEYS = {
    "users": "user_id",
    "accounts": "account_id",
    "payment_methods": "payment_id",
    "transfers": "txn_id",
    "fraud_log": "fraud_id",
}

# Foreign keys: (table, column, referenced table).
FOREIGN_KEYS = (
    ("accounts", "user_id", "users"),
    ("payment_methods", "user_id", "users"),
    ("transfers", "sender_account_id", "accounts"),
    ("transfers", "receiver_account_id", "accounts"),
    ("transfers", "payment_id", "payment_methods"),
    ("fraud_log", "txn_id", "transfers"),
)

# Status and type texts, matched exactly as stored.
BLOCKED = "BLOCKED"
ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"
PENDING = "Pending"
SUCCESS = "SUCCESS"
