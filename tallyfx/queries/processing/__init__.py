"""Queries that populate the processed table with full, daily, backfill or incremental loads, and publish it."""

from collections.abc import Sequence
from datetime import date

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.operators.rates import build_rate_lookup
from tallyfx.plans import backfill, normalization, rate_files, warehouse
from tallyfx.plans.incremental import IncrementalLoad
from tallyfx.queries.shared import (
    make_catalog_table_name,
    received_before,
    materialize_rate_sheets,
)
from tallyfx.schemas import REPORTING_CURRENCY
from tallyfx.sinks.catalog import crawl, discover_table
from tallyfx.sinks.lake import Lake
from tallyfx.sources.inputs import InputReader

RUN_DATES = (date(2025, 6, 26), date(2025, 6, 27), date(2025, 6, 27))
LOAD_DATES = (date(2024, 7, 1), date(2025, 1, 1))
SECOND_DELIVERY_FROM = date(2025, 1, 1)

_STORAGE_ONLY_COLUMNS = ("chq_no", "value_date", "received_at")


def normalize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert accepted withdrawals and deposits to each day's base currency, and return the processed table."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.fresh(spark, "processed")
    return (
        normalization.normalize(
            inputs.ledger(), build_rate_lookup(inputs.landings()), lake
        )
        .read()
        .drop(*_STORAGE_ONLY_COLUMNS)
    )


def normalize_to_sgd(
    spark: SparkSession, data_dir: str, target: str = REPORTING_CURRENCY
) -> DataFrame:
    """Convert every accepted posting to SGD or another target currency, and return the processed table."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.fresh(spark, "processed")
    processed_table = normalization.normalize(
        inputs.ledger(), build_rate_lookup(inputs.landings()), lake, target
    )
    return processed_table.read().drop(*_STORAGE_ONLY_COLUMNS)


def daily_ledger_run(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Run the daily job for each run date in order, including reruns, and return the processed table."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.fresh(spark, "daily", quarantine_by="day")
    rate_files.land_latest_files(
        inputs.landings(), lake, min(run_dates), max(run_dates)
    )
    for run_date in run_dates:
        normalization.run_day(inputs.ledger(), run_date, lake, lake.rate_folder)
    return (
        lake.processed()
        .read()
        .drop(*_STORAGE_ONLY_COLUMNS, "details", "balance_amt", "base")
    )


def backfill_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ledger's full date range, stopping halfway and resuming, and return the run log."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.fresh(spark, "backfill")
    ledger = inputs.ledger()
    rate_sheets = materialize_rate_sheets(spark, data_dir)
    start, end = ledger.agg(F.min("txn_date"), F.max("txn_date")).first()
    if start:
        half_range_days = (end - start).days // 2 + 1
        backfill.backfill(
            ledger,
            rate_sheets,
            lake,
            start,
            end,
            days_per_step=half_range_days,
            max_steps=1,
        )
        backfill.backfill(
            ledger, rate_sheets, lake, start, end, days_per_step=half_range_days
        )
    return backfill.get_run_log(lake).read()


def incremental_ledger_load(
    spark: SparkSession, data_dir: str, load_dates: Sequence[date] = LOAD_DATES
) -> DataFrame:
    """Load incrementally as of each load date, then twice from the full ledger, and return rows with their load run."""
    inputs = InputReader(spark, data_dir)
    loader = IncrementalLoad(Lake.fresh(spark, "incremental"))
    ledger = inputs.ledger()
    rate_sheets = materialize_rate_sheets(spark, data_dir)
    for snapshot in (
        *(ledger.filter(received_before(load_date)) for load_date in load_dates),
        ledger,
        ledger,
    ):
        loader.run(snapshot, rate_sheets)
    amount_cols = ("normalized_withdrawal", "normalized_deposit")
    return loader.processed.read().select(
        "txn_id", "account_id", "txn_date", *amount_cols, "load_run"
    )


def catalog_processed_table(
    spark: SparkSession, data_dir: str, second_from: date = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Write the processed table in two batches, crawl it after each and once more, and query daily totals with SQL."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.fresh(spark, "crawled")
    processed_table = lake.processed()
    table_name = make_catalog_table_name(lake)
    postings = normalization.build_processed_rows(
        inputs.ledger(), build_rate_lookup(inputs.landings())
    )

    def crawl_partitions() -> list[str]:
        return crawl(
            discover_table(spark, processed_table.path) or processed_table, table_name
        )

    processed_table.replace(postings.filter(F.col("txn_date") < second_from))
    crawl_results = [crawl_partitions()]
    processed_table.replace(postings.filter(F.col("txn_date") >= second_from))
    crawl_results += [crawl_partitions(), crawl_partitions()]
    discovered_partitions = pyarrow.Table.from_pylist(
        [
            {"folder": partition, "crawl": crawl_id}
            for crawl_id, partitions in enumerate(crawl_results, 1)
            for partition in partitions
        ],
        pyarrow.schema({"folder": "string", "crawl": "int32"}),
    )
    return spark.sql(
        """
        SELECT txn_date, crawl AS found_in_crawl, row_count, withdrawal_total, deposit_total
        FROM (
            SELECT txn_date, count(*) AS row_count,
                   coalesce(sum(normalized_withdrawal), 0) AS withdrawal_total,
                   coalesce(sum(normalized_deposit), 0) AS deposit_total
            FROM IDENTIFIER(:name) GROUP BY txn_date
        )
        JOIN {discoveries} ON folder = 'txn_date=' || txn_date
        """,
        args={"name": table_name},
        discoveries=spark.createDataFrame(discovered_partitions),
    )


def load_warehouse_model(
    spark: SparkSession, data_dir: str, jdbc_url: str | None = None
) -> DataFrame:
    """Load the star schema into the lake or a database, and return totals by month, currency, channel and side."""
    lake = Lake.fresh(spark, "warehouse")
    rate_sheets = materialize_rate_sheets(spark, data_dir)
    target = warehouse.open_warehouse(lake, make_catalog_table_name(lake), jdbc_url)
    postings = normalization.build_processed_rows(
        InputReader(spark, data_dir).ledger(), rate_sheets, REPORTING_CURRENCY
    )
    warehouse.load_star_schema(postings, rate_sheets, target)
    return warehouse.build_monthly_overview(target)
