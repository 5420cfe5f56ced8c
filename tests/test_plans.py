"""Physical plan checks: pushdown, pruning, no cartesian products, no
single-task windows over the ledger, and Python only where it is needed."""

from __future__ import annotations

import pytest

from payrisk import jobs
from payrisk.sources.prepared import prepare_ledger


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    text = plan(jobs.recently_active_senders(spark, small_dir))
    assert "PushedFilters: [IsNotNull(txn_time), GreaterThan(txn_time" in text
    fan = plan(jobs.fan_out_senders(spark, small_dir))
    assert "ReadSchema: struct<sender_account_id:bigint,receiver_account_id:bigint>" in fan


NO_PYTHON = ["sender_risk_profile", "screen_transactions", "fraud_share_by_user", "circular_transfers",
             "top_amount_tile", "median_amount", "amount_percent_rank", "key_violations", "row_violations", "transfer_parties"]


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_cartesian_product_or_python(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["rolling_average_amount", "back_to_back_transfers"])
def test_previous_rows_need_no_join_or_further_shuffle(spark, small_dir, name):
    # The rows are ranged once and then read as a stream by Arrow batches.
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "MapInArrow" in text and "Join" not in text and "Exchange" not in text


@pytest.mark.parametrize("name", ["rolling_average_amount", "back_to_back_transfers", "longest_gap",
                                  "rising_amount_senders", "falling_amount_senders", "top_amount_tile",
                                  "median_amount", "last_transfer_alerted"])
def test_sequence_reports_use_no_window(spark, small_dir, name):
    # Positions come from range partitioning, so no window (which would hold a
    # whole sender, or the whole ledger, in one task) appears in the plan.
    assert "Window" not in plan(getattr(jobs, name)(spark, small_dir))


def test_top_per_method_limits_before_the_shuffle(spark, small_dir):
    text = plan(jobs.top_transfers_per_method(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_percent_rank_window_is_per_range_partition(spark, small_dir):
    # The only window runs within one range partition of the distinct amounts.
    text = plan(jobs.amount_percent_rank(spark, small_dir))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("], [_part#" in line for line in windows)


def test_unknown_keys_are_found_without_sorting_references_against_keys(spark, small_dir):
    assert "LeftAnti" not in plan(jobs.key_violations(spark, small_dir))
