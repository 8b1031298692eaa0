"""Per-account statements, balances and activity patterns."""

from pyspark.sql import DataFrame, SparkSession

from tallyfx.operators import accounts, balances, recurring
from tallyfx.operators.validation import filter_accepted
from tallyfx.queries.shared import load_sgd_ledger, load_sgd_postings
from tallyfx.sources.inputs import InputReader


def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's monthly SGD statement with opening and closing balances, including inactive months."""
    return accounts.monthly_statements(load_sgd_postings(spark, data_dir))


def account_financial_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's income, spending and stability metrics in SGD to support loan decisions."""
    return accounts.financial_health(load_sgd_postings(spark, data_dir))


def loan_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time SGD features for each loan application over a 180-day lookback window."""
    histories = accounts.applicant_histories(
        InputReader(spark, data_dir).applications(), load_sgd_postings(spark, data_dir)
    )
    feature_cols = (
        "txn_count",
        "deposits_sgd",
        "withdrawals_sgd",
        "foreign_count",
        "overdrawn_count",
        "last_balance",
    )
    return histories.select("application_id", "account_id", "applied_on", *feature_cols)


def rolling_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's trailing 30-day and 90-day cash flows in SGD for every day it was active."""
    return accounts.rolling_flows(load_sgd_postings(spark, data_dir))


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's average and minimum daily balance per month, forward-filling inactive days."""
    return balances.monthly_averages(InputReader(spark, data_dir).ledger())


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's continuous overdraft periods, with their duration and peak overdraft."""
    return balances.overdrafts(InputReader(spark, data_dir).ledger())


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each account's recurring monthly income and payments, such as salary, rent and subscriptions."""
    return recurring.detect_recurring_series(
        filter_accepted(InputReader(spark, data_dir).ledger())
    )


def account_currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's turnover by currency."""
    return accounts.currency_mix(load_sgd_postings(spark, data_dir))


def foreign_spending_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's foreign-currency spending into trips and total their cost in SGD."""
    return accounts.foreign_trips(load_sgd_postings(spark, data_dir))


def dormant_account_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reactivated after 90 inactive days, with first-week SGD volume, for account takeover checks."""
    return accounts.reactivations(load_sgd_ledger(spark, data_dir))
