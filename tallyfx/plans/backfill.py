"""Batched backfill of a long date range, with a run log so that an interrupted run can resume."""

from datetime import date
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.dates import date_range, is_in_dates
from tallyfx.operators.calendar import date_spine
from tallyfx.operators.validation import REJECTED, add_validation_status
from tallyfx.plans.normalization import (
    build_processed_rows,
    quarantine,
    apply_resolved_corrections,
)
from tallyfx.schemas import SIDES
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_date
from tallyfx.sinks.table import Table


def get_run_log(lake: Lake) -> Table:
    """Return the run log table: one row per completed date, reconciling the read, rejected and stored row counts."""
    schema = """
        run_date DATE, rows_read BIGINT, rows_rejected BIGINT, withdrawal_faults BIGINT, deposit_faults BIGINT,
        rows_stored BIGINT, rows_unconverted BIGINT, has_rates BOOLEAN
    """
    return lake.table("run_log", schema, by_date("step_start"))


def backfill(
    ledger: DataFrame,
    sheets: DataFrame,
    lake: Lake,
    start: date,
    end: date,
    days_per_step: int = 92,
    max_steps: int | None = None,
) -> Table:
    """Process the dates from ``start`` through ``end`` that are not yet in the run log, and return the log.

    Each step processes its dates as a batch and logs them last, so the next run overwrites any partially written date.
    ``max_steps`` ends a run early, for example to fit a maintenance window.
    """
    run_log = get_run_log(lake)
    completed_days = {
        row.run_date for row in run_log.read().select("run_date").collect()
    }
    pending_days = [day for day in date_range(start, end) if day not in completed_days]
    for days in islice(batched(pending_days, days_per_step), max_steps):
        source = apply_resolved_corrections(
            ledger.filter(is_in_dates("txn_date", days)), lake, days
        )
        quarantine(source, lake, days)
        lake.processed().replace_days(build_processed_rows(source, sheets), days)
        run_log.replace(
            _reconcile_row_counts(
                days, source, lake.processed().read_days(days), sheets
            )
        )
    return run_log


def _reconcile_row_counts(
    days: tuple[date, ...], source: DataFrame, stored: DataFrame, sheets: DataFrame
) -> DataFrame:
    calendar = date_spine(source.sparkSession, days[0], days[-1], "txn_date")
    validated = add_validation_status(source)
    source_counts = validated.groupBy("txn_date").agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("status") == REJECTED).alias("rows_rejected"),
        *(F.count_if(f"{side}_flag").alias(f"{side}_faults") for side in SIDES),
    )
    is_unconverted = (
        F.col("normalized_withdrawal").isNull() | F.col("normalized_deposit").isNull()
    )
    stored_counts = stored.groupBy("txn_date").agg(
        F.count("*").alias("rows_stored"),
        F.count_if(is_unconverted).alias("rows_unconverted"),
    )
    dates_with_rates = sheets.select(
        F.col("rate_date").alias("txn_date"), F.lit(True).alias("has_rates")
    )
    return (
        calendar.filter(is_in_dates("txn_date", days))
        .join(source_counts, "txn_date", "left")
        .join(stored_counts, "txn_date", "left")
        .join(dates_with_rates, "txn_date", "left")
        .fillna(0)
        .fillna(False)
        .withColumns({"run_date": F.col("txn_date"), "step_start": F.lit(days[0])})
    )
