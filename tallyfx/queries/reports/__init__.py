"""Bank-wide reports and searches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfx.operators import reports
from tallyfx.operators.conversion import to_base
from tallyfx.operators.rates import build_file_sheets, build_rate_lookup
from tallyfx.operators.validation import filter_accepted
from tallyfx.plans.search import InvertedIndex
from tallyfx.queries.shared import load_sgd_postings
from tallyfx.sinks.lake import Lake
from tallyfx.sources.inputs import InputReader

REPORT_DATE = date(2024, 12, 1)
SEARCHES = ("late fee", "overdue invoice", "café", "退款")


def monthly_withdrawals_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum withdrawals in SGD by month."""
    return reports.compute_monthly_withdrawals(load_sgd_postings(spark, data_dir))


def top_accounts_by_monthly_deposit(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top accounts by average monthly deposit in SGD."""
    return reports.find_top_depositors(load_sgd_postings(spark, data_dir), count)


def day_report(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the postings for ``report_date`` in the base currency, ranked by withdrawal amount descending."""
    inputs = InputReader(spark, data_dir)
    postings = to_base(
        filter_accepted(inputs.ledger()), build_rate_lookup(inputs.landings())
    )
    report_rows = postings.drop("chq_no", "value_date", "received_at", "base")
    value_cols = report_rows.drop("txn_id", "account_id", "txn_date").columns
    return reports.rank_postings_for_day(report_rows, report_date).select(
        "txn_id", "place", "account_id", "txn_date", *value_cols
    )


def totals_in_reporting_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly withdrawals and deposits in each of the five main currencies, using daily cross rates."""
    inputs = InputReader(spark, data_dir)
    return reports.compute_totals_in_currencies(
        filter_accepted(inputs.ledger()), build_file_sheets(inputs.landings())
    )


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of SGD volume and active accounts by period, currency and side, with all subtotals."""
    gold_table = Lake.fresh(spark, "dashboard").table("rollup", reports.ROLLUP_SCHEMA)
    gold_table.overwrite(reports.build_rollup(load_sgd_postings(spark, data_dir)))
    return gold_table.read()


def search_transactions(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES
) -> DataFrame:
    """Build an inverted index over the accepted postings' descriptions and run the searches against it."""
    index = InvertedIndex(Lake.fresh(spark, "search"))
    index.build(filter_accepted(InputReader(spark, data_dir).ledger()))
    return index.search(searches)
