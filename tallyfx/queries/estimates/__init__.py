"""Approximate aggregations and samples whose cost is independent of the ledger's column cardinality."""

from pyspark.sql import DataFrame, SparkSession

from tallyfx.operators import sketches
from tallyfx.operators.validation import filter_accepted
from tallyfx.queries.shared import load_sgd_postings
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_month
from tallyfx.sources.inputs import InputReader


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist daily account sketches and use them to estimate daily and trailing 30-day active accounts."""
    activity_table = Lake.fresh(spark, "activity").table(
        "daily_activity", sketches.DAILY_ACTIVITY_SCHEMA, by_month("txn_date")
    )
    activity_table.overwrite(
        sketches.summarize_daily_activity(
            filter_accepted(InputReader(spark, data_dir).ledger())
        )
    )
    return sketches.estimate_active_accounts(activity_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of withdrawal and deposit amounts in SGD per month."""
    return sketches.estimate_amount_quantiles(load_sgd_postings(spark, data_dir))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the posting descriptions that appear in at least 0.1% of rows, with their counts."""
    return sketches.find_frequent_descriptions(InputReader(spark, data_dir).ledger())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of accepted and rejected rows from each month for manual review."""
    return sketches.draw_stratified_sample(InputReader(spark, data_dir).ledger())
