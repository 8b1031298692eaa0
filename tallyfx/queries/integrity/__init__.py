"""Integrity checks for suspicious postings and for load timeliness and completeness."""

from pyspark.sql import DataFrame, SparkSession

from tallyfx.operators import controls, integrity
from tallyfx.operators.rates import build_file_sheets, build_rate_lookup
from tallyfx.plans.normalization import normalize
from tallyfx.queries.shared import load_sgd_postings
from tallyfx.sinks.lake import Lake
from tallyfx.sources.inputs import InputReader


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose reported balance doesn't reconcile with the previous balance and the converted amounts."""
    inputs = InputReader(spark, data_dir)
    return integrity.find_balance_mismatches(
        inputs.ledger(), build_rate_lookup(inputs.landings())
    )


def repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings that the source resent with new IDs, and link each to its original."""
    return integrity.find_duplicate_rows(InputReader(spark, data_dir).ledger())


def reused_cheques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cheque numbers presented more than once by the same account."""
    return integrity.find_reused_cheques(InputReader(spark, data_dir).ledger())


def unusual_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier withdrawals whose SGD amount is far above the account's recent spending."""
    return integrity.find_outlier_withdrawals(load_sgd_postings(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows a same-day load misses and the lookback window that later loads need."""
    return integrity.arrival_lags(InputReader(spark, data_dir).ledger())


def daily_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row and rejection counts with the weekday baseline to detect truncated or duplicate deliveries."""
    return controls.check_load_health(InputReader(spark, data_dir).ledger())


def reconcile_stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the ledger, then reconcile daily control totals to verify that every row is stored once and unchanged."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.fresh(spark, "reconciled")
    processed_table = normalize(
        inputs.ledger(), build_rate_lookup(inputs.landings()), lake
    )
    return controls.reconcile_control_totals(
        inputs.ledger(), processed_table.read(), lake.quarantine.read()
    )


def implied_bank_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the bank's daily rates from its balances to detect incorrect provider rates and fill missing ones."""
    inputs = InputReader(spark, data_dir)
    return integrity.implied_prices(
        inputs.ledger(), build_file_sheets(inputs.landings())
    )
