"""Runnable jobs: each takes a session and the folder holding the stored
tables (``<root>/<table>.parquet``) and returns its result as a DataFrame.

These are the entry points a scheduler or notebook calls; the transformations
themselves live in :mod:`payrisk.operators`, :mod:`payrisk.plans`,
:mod:`payrisk.sources` and :mod:`payrisk.streaming` and take DataFrames.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import daily, integrity, ledger, rules
from payrisk.plans import alerts, behaviour, forecast, habits, history, investigations, network, profile, scoring, sequences, tracing
from payrisk.session import shared_folder
from payrisk.sources import cleaning, prepared, tables as sources, writer
from payrisk.sources.tables import StoredTables, read_tables
from payrisk.streaming import streams, velocity


def _t(spark: SparkSession, root: str) -> StoredTables:
    return read_tables(spark, root)


# Sources and integrity

def load_tables(spark: SparkSession, root: str) -> DataFrame:
    return sources.load_report(_t(spark, root))


def row_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.row_violations(_t(spark, root))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.key_violations(_t(spark, root))


def load_clean_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the transfer feed, write it by day with its quarantine, read it back."""
    x = _t(spark, root)
    clean = cleaning.clean_ledger(x.transfers, x.accounts, x.payment_methods)
    return cleaning.write_clean_ledger(clean, _output_folder(spark, "load_clean_ledger", out))


def prepare_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store transfers and alerts so in ``out`` that many reports can read them without joining them anew."""
    return prepared.prepare_ledger(_t(spark, root), _output_folder(spark, "prepare_ledger", out))


# Screening

def screen_transactions(spark: SparkSession, root: str, out: str | None = None, batch: str = "stored") -> DataFrame:
    """Screen the stored transfers and append the alerts to an alert log."""
    x = _t(spark, root)
    alerts_found = rules.screen_transactions(x.transfers, x.accounts, x.payment_methods)
    log = _output_folder(spark, "screen_transactions", out)
    return rules.append_alerts(alerts_found, log, batch).select(*rules.ALERT_COLUMNS)


def rule_upi_limit(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return rules.rule_upi_limit(x.transfers, x.payment_methods)


def rule_card_limit(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return rules.rule_card_limit(x.transfers, x.payment_methods)


def rule_net_banking_limit(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return rules.rule_net_banking_limit(x.transfers, x.payment_methods)


def rule_wallet_limit(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return rules.rule_wallet_limit(x.transfers, x.payment_methods)


def rule_blocked_sender(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return rules.rule_blocked_sender(x.transfers, x.accounts)


def rule_inactive_method(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return rules.rule_inactive_method(x.transfers, x.payment_methods)


# Ledger actions

def settle_transfers(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return ledger.settle_transfers(x.transfer_requests, x.accounts, x.payment_methods)


def post_transfers(spark: SparkSession, root: str, out: str | None = None, batch: str = "requests") -> DataFrame:
    """Settle and post the stored request batch; write ledger rows and the snapshot."""
    x = _t(spark, root)
    posting = ledger.post_transfers(x.transfer_requests, x.accounts, x.payment_methods)
    return ledger.write_posting(posting, _output_folder(spark, "post_transfers", out), batch)


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return ledger.account_balances(x.accounts, ledger.requested_accounts(x.transfer_requests))


def block_repeat_offenders(spark: SparkSession, root: str, out: str | None = None, batch: str = "current") -> DataFrame:
    """Block repeat offenders; write the blocked list and the new snapshot."""
    x = _t(spark, root)
    blocking = ledger.block_repeat_offenders(x.accounts, x.transfers, x.fraud_log)
    return ledger.write_blocking(blocking, _output_folder(spark, "block_repeat_offenders", out), batch)


# Views

def fraud_transactions(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.fraud_transactions(x.transfers, x.fraud_log)


def blocked_accounts(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.blocked_accounts(x.accounts, x.users)


# Alert reports

def blocked_offender_report(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.blocked_offender_report(x.accounts, x.users, x.transfers, x.fraud_log)


def alerts_by_method(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.alerts_by_method(x.fraud_log, x.transfers, x.payment_methods)


def riskiest_pair(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.riskiest_pair(x.transfers, x.fraud_log)


def fraud_share_by_user(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.fraud_share_by_user(x.users, x.accounts, x.transfers, x.fraud_log)


def fraud_ratio_by_method(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.fraud_ratio_by_method(x.transfers, x.fraud_log, x.payment_methods)


def recent_alert_bursts(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.recent_alert_bursts(x.transfers, x.fraud_log)


def mostly_fraud_users(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.mostly_fraud_users(x.users, x.accounts, x.transfers, x.fraud_log)


def daily_alert_trend(spark: SparkSession, root: str) -> DataFrame:
    return alerts.daily_alert_trend(_t(spark, root).fraud_log)


def alert_reason_share(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_reason_share(_t(spark, root).fraud_log)


def multi_method_fraud_users(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.multi_method_fraud_users(x.payment_methods, x.accounts, x.transfers, x.fraud_log)


def fraud_density(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.fraud_density(x.transfers, x.fraud_log)


def max_alerted_amount(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.max_alerted_amount(x.transfers, x.fraud_log)


def clean_high_volume_senders(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.clean_high_volume_senders(x.transfers, x.fraud_log)


def fraud_vs_normal_average(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.fraud_vs_normal_average(x.transfers, x.fraud_log)


def last_transfer_alerted(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.last_transfer_alerted(x.transfers, x.fraud_log)


def senders_to_fraudsters(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.senders_to_fraudsters(x.transfers, x.fraud_log)


def two_sided_fraud_accounts(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return alerts.two_sided_fraud_accounts(x.transfers, x.fraud_log)


# Investigations

def reconcile_alert_log(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return investigations.reconcile_alert_log(x.transfers, x.accounts, x.payment_methods, x.fraud_log)


def split_payments(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return investigations.split_payments(x.transfers, x.payment_methods)


def monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return investigations.monthly_statements(x.accounts, x.transfers)


def accounts_tied_to_blocked(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return investigations.accounts_tied_to_blocked(x.users, x.accounts)


def trace_blocked_money(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return tracing.trace_blocked_money(x.transfers, x.accounts)


def predict_alerted_senders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast the latest 30 days; keep the model and its ranking quality in ``out``."""
    x = _t(spark, root)
    return forecast.predict_alerted_senders(x.transfers, x.fraud_log, _output_folder(spark, "predict_alerted_senders", out))


def audit_overdrafts(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return history.audit_overdrafts(x.transfers, x.accounts)


def backtest_blocking(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return history.backtest_blocking(x.transfers, x.fraud_log)


def open_fraud_cases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gather pending alerts into cases; which alert is in which case is kept in ``out``."""
    x = _t(spark, root)
    return history.open_fraud_cases(x.fraud_log, x.transfers, _output_folder(spark, "open_fraud_cases", out))


def detect_unusual_transfers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the latest 30 days against habits learned before; the habits are kept in ``out``."""
    return habits.detect_unusual_transfers(_t(spark, root).transfers, _output_folder(spark, "detect_unusual_transfers", out))


# Behaviour

def micro_transfer_senders(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.micro_transfer_senders(_t(spark, root).transfers)


def users_without_transfers(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return behaviour.users_without_transfers(x.users, x.accounts, x.transfers)


def recently_active_senders(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.recently_active_senders(_t(spark, root).transfers)


def always_high_value_senders(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.always_high_value_senders(_t(spark, root).transfers)


def sender_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.sender_activity_span(_t(spark, root).transfers)


def volume_above_balance(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return behaviour.volume_above_balance(x.users, x.accounts, x.transfers)


def single_large_transfer_senders(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.single_large_transfer_senders(_t(spark, root).transfers)


def above_average_frequency_senders(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.above_average_frequency_senders(_t(spark, root).transfers)


def peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.peak_hour(_t(spark, root).transfers)


def repeat_senders(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.repeat_senders(_t(spark, root).transfers)


def drained_accounts(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return behaviour.drained_accounts(x.accounts, x.transfers)


def duplicate_amounts(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.duplicate_amounts(_t(spark, root).transfers)


def repeated_amounts(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.repeated_amounts(_t(spark, root).transfers)


def weekday_weekend_split(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.weekday_weekend_split(_t(spark, root).transfers)


# Network

def transfer_parties(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return network.transfer_parties(x.transfers, x.accounts, x.users)


def account_flows(spark: SparkSession, root: str) -> DataFrame:
    return network.account_flows(_t(spark, root).transfers)


def net_outflow(spark: SparkSession, root: str) -> DataFrame:
    return network.net_outflow(_t(spark, root).transfers)


def fan_out_senders(spark: SparkSession, root: str) -> DataFrame:
    return network.fan_out_senders(_t(spark, root).transfers)


def circular_transfers(spark: SparkSession, root: str) -> DataFrame:
    return network.circular_transfers(_t(spark, root).transfers)


# Sequences

def above_sender_average(spark: SparkSession, root: str) -> DataFrame:
    return sequences.above_sender_average(_t(spark, root).transfers)


def back_to_back_transfers(spark: SparkSession, root: str) -> DataFrame:
    return sequences.back_to_back_transfers(_t(spark, root).transfers)


def longest_gap(spark: SparkSession, root: str) -> DataFrame:
    return sequences.longest_gap(_t(spark, root).transfers)


def rising_amount_senders(spark: SparkSession, root: str) -> DataFrame:
    return sequences.rising_amount_senders(_t(spark, root).transfers)


def falling_amount_senders(spark: SparkSession, root: str) -> DataFrame:
    return sequences.falling_amount_senders(_t(spark, root).transfers)


def rolling_average_amount(spark: SparkSession, root: str) -> DataFrame:
    return sequences.rolling_average_amount(_t(spark, root).transfers)


# Scoring and order statistics

def sender_risk_score(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return scoring.sender_risk_score(x.transfers, x.fraud_log)


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return scoring.amount_outliers(_t(spark, root).transfers)


def user_fraud_score(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return scoring.user_fraud_score(x.users, x.accounts, x.transfers, x.fraud_log)


def amount_risk_level(spark: SparkSession, root: str) -> DataFrame:
    return scoring.amount_risk_level(_t(spark, root).transfers)


def near_max_transfers(spark: SparkSession, root: str) -> DataFrame:
    return scoring.near_max_transfers(_t(spark, root).transfers)


def top_amount_tile(spark: SparkSession, root: str) -> DataFrame:
    return scoring.top_amount_tile(_t(spark, root).transfers)


def amount_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    return scoring.amount_percent_rank(_t(spark, root).transfers)


def median_amount(spark: SparkSession, root: str) -> DataFrame:
    return scoring.median_amount(_t(spark, root).transfers)


def top_transfers_per_method(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return scoring.top_transfers_per_method(x.transfers, x.payment_methods)


# Profiles and approximations

def sender_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return profile.sender_risk_profile(x.transfers, x.fraud_log)


def approx_distinct_receivers(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_distinct_receivers(_t(spark, root).transfers)


def approx_median_amount(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_median_amount(_t(spark, root).transfers)


def process_payments(spark: SparkSession, root: str, out: str | None = None, batch: str = "requests") -> DataFrame:
    """Run the stored request batch end to end and return the final accounts.

    Rerunning a ``batch`` in the same folder ``out`` overwrites that batch only.
    """
    x = _t(spark, root)
    out_root = _output_folder(spark, "process_payments", out)
    done = ledger.process_payments(x.transfer_requests, x.accounts, x.payment_methods,
                                   ledger.opening_alerts(x.transfers, x.fraud_log), out_root, batch)
    return ledger.declared_balances(done.accounts)


def run_daily_batches(spark: SparkSession, root: str, out: str | None = None, start: date | None = None) -> DataFrame:
    """Run the stored requests day by day; ``start`` goes on from that day in an earlier ``out``."""
    x = _t(spark, root)
    return daily.run_daily_batches(x.transfer_requests, x.accounts, x.payment_methods, x.transfers, x.fraud_log,
                                   _output_folder(spark, "run_daily_batches", out), start)


# Writes and streams. A job that writes takes the folder to write to. Without one
# it uses a fresh folder under the cluster's shared checkpoint location, so that a
# run never returns or replaces what an earlier one left. Streams resume when they
# are given the folder of an earlier run.

def _output_folder(spark: SparkSession, job: str, out: str | None) -> str:
    return out or shared_folder(spark, "payrisk-jobs", uuid4().hex, job)


def write_tables(spark: SparkSession, root: str, out: str | None = None, batch: str = "current") -> DataFrame:
    return writer.write_tables(_t(spark, root), _output_folder(spark, "write_tables", out), batch)


def stream_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    x = _t(spark, root)
    out = _output_folder(spark, "stream_alerts", out)
    source = streams.read_transfer_stream(spark, sources.table_path(root, "transfers"))
    q = streams.start_alert_stream(source, x.accounts, x.payment_methods, f"{out}/sink",
                                   f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(streams.ALERT_SCHEMA).parquet(f"{out}/sink")


def stream_repeat_offenders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    x = _t(spark, root)
    out = _output_folder(spark, "stream_repeat_offenders", out)
    source = streams.read_transfer_stream(spark, sources.table_path(root, "transfers"))
    q = streams.start_repeat_offender_stream(source, x.accounts, x.payment_methods,
                                             f"{out}/sink", f"{out}/checkpoint")
    q.awaitTermination()
    return streams.repeat_offenders(spark, f"{out}/sink")


def stream_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    x = _t(spark, root)
    out = _output_folder(spark, "stream_balances", out)
    source = streams.read_transfer_stream(spark, sources.table_path(root, "transfers"))
    streams.start_balance_stream(source, f"{out}/sink", f"{out}/checkpoint").awaitTermination()
    return streams.balances(x.accounts, f"{out}/sink")


def stream_process_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    x = _t(spark, root)
    out = _output_folder(spark, "stream_process_payments", out)
    source = streams.read_request_stream(spark, sources.table_path(root, "transfer_requests"))
    q = streams.start_payment_stream(source, x.accounts, x.payment_methods, x.transfers,
                                     x.fraud_log, f"{out}/batches", f"{out}/checkpoint")
    q.awaitTermination()
    return streams.latest_accounts(spark, f"{out}/batches")


def stream_sender_velocity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _output_folder(spark, "stream_sender_velocity", out)
    source = streams.read_transfer_stream(spark, sources.table_path(root, "transfers"))
    velocity.start_velocity_stream(source, out, f"{out}/checkpoint").awaitTermination()
    return velocity.sender_velocity(spark, out)


def circular_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs paid in both directions, one row per ordered pair with its copy count."""
    return network.circular_transfers(_t(spark, root).transfers, expand=False)


def method_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    x = _t(spark, root)
    return behaviour.method_owner_mismatch(x.transfers, x.accounts, x.payment_methods)


def daily_sender_volume(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.daily_sender_volume(_t(spark, root).transfers)


def alert_case_backlog(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_case_backlog(_t(spark, root).fraud_log)
