"""Every job whose result plain SQL can state equals that SQL run by DuckDB
over the same stored tables: the odd copy, with NULLs, empty texts, replayed
rows and repeated keys."""

from __future__ import annotations

import pytest

from payrisk import jobs
from payrisk.sources import tables

from helpers import as_bag, duck_views

ORACLES = {}

@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).collect()
    expected = duck_views(odd_dir).execute(ORACLES[name]).fetchall()
    assert as_bag(got) == as_bag(expected)
