"""Comparison helpers for tests."""

from __future__ import annotations

import decimal

import duckdb

TABLES = ("users", "accounts", "payment_methods", "transfers", "fraud_log", "transfer_requests")


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
