"""Data quality checks for exchange rates."""

from pyspark.sql import DataFrame, SparkSession

from tallyfx.operators import rate_quality
from tallyfx.operators.rates import build_file_sheets, build_topic_sheets
from tallyfx.operators.validation import filter_accepted
from tallyfx.sources.inputs import InputReader


def missing_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unconverted amounts by date and currency code, with the total affected and the reason."""
    inputs = InputReader(spark, data_dir)
    return rate_quality.summarize_unmatched_legs(
        filter_accepted(inputs.ledger()), build_file_sheets(inputs.landings())
    )


def missing_rate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates whose rates need to be refetched, with the postings affected."""
    inputs = InputReader(spark, data_dir)
    return rate_quality.find_dates_without_rates(inputs.ledger(), inputs.landings())


def audit_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the name, structure, declared date and values of every landed rate file."""
    return rate_quality.audit_landings(InputReader(spark, data_dir).landings())


def rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily return and 30-day volatility against SGD, and flag suspicious jumps."""
    return rate_quality.compute_volatility(
        build_file_sheets(InputReader(spark, data_dir).landings())
    )


def reconcile_rate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile SGD prices between the daily rate files and the rate topic."""
    inputs = InputReader(spark, data_dir)
    return rate_quality.reconcile_prices(
        build_file_sheets(inputs.landings()), build_topic_sheets(inputs.messages())
    )
