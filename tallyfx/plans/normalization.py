"""The core job: validate, convert and publish the ledger, in full or for a single run date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.dates import is_in_dates
from tallyfx.operators.calendar import date_spine
from tallyfx.operators.conversion import convert
from tallyfx.operators.rates import compute_sheet_hashes
from tallyfx.operators.skew import broadcast_if_small
from tallyfx.operators.validation import (
    filter_accepted,
    filter_invalid,
    cast_to_declared_types,
)
from tallyfx.schemas import REPORTING_CURRENCY
from tallyfx.sinks.folders import cached, exists
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import UNDATED_PERIOD
from tallyfx.sinks.table import Table
from tallyfx.sources.rate_folder import read_sheets


def build_processed_rows(
    ledger: DataFrame, rate_sheets: DataFrame, target_currency: str | None = None
) -> DataFrame:
    """Filter the raw ledger to accepted rows, cast them to the declared types and convert their amounts."""
    return convert(
        cast_to_declared_types(filter_accepted(ledger)), rate_sheets, target_currency
    )


def normalize(
    ledger: DataFrame,
    rate_sheets: DataFrame,
    lake: Lake,
    target_currency: str | None = None,
    into: Table | None = None,
) -> Table:
    """Overwrite the ledger's dates in the quarantine and processed tables, leaving all other dates unchanged."""
    dates = [row.txn_date for row in ledger.select("txn_date").distinct().collect()]
    non_null_dates = [day for day in dates if day]
    table = into or lake.processed(target_currency)
    corrected = apply_resolved_corrections(ledger, lake, non_null_dates)
    quarantine(corrected, lake, dates)
    table.replace_days(
        build_processed_rows(corrected, rate_sheets, target_currency), non_null_dates
    )
    _record_applied_rates(rate_sheets, non_null_dates, lake, table)
    return table


def run_day(
    ledger: DataFrame,
    run_date: date,
    lake: Lake,
    rate_folder: str,
    target_currency: str | None = None,
) -> Table:
    """Run validation, the bronze load and currency conversion for one date, using that date's rate file.

    Each stage overwrites only that date, and an error in any stage aborts the run. A failed run can therefore be
    recovered by rerunning the date.
    """
    corrected = apply_resolved_corrections(
        ledger.filter(F.col("txn_date") == run_date), lake, [run_date]
    )
    quarantine(corrected, lake, [run_date])
    lake.bronze.replace_days(
        cast_to_declared_types(filter_accepted(corrected)), [run_date]
    )
    processed = lake.processed(target_currency)
    with cached(read_sheets(lake.spark, rate_folder, run_date)) as rate_sheet:
        converted = convert(
            lake.bronze.read_days([run_date]),
            broadcast_if_small(rate_sheet),
            target_currency,
        )
        processed.replace_days(converted, [run_date])
        _record_applied_rates(rate_sheet, [run_date], lake, processed)
    return processed


def apply_resolved_corrections(
    ledger: DataFrame, lake: Lake, dates: Collection[date] | None = None
) -> DataFrame:
    """Drop rejected rows that corrections have resolved, and add the corrected versions of the released ones.

    A correction may move a row to another date. If the ``dates`` being overwritten are given, only rows released to
    those dates are added, regardless of their original date.
    """
    if not exists(lake.spark, lake.settlements.path):
        return ledger
    lake.settlements.recover()
    resolved = lake.settlements.read()
    released = (
        resolved.filter(F.isnotnull("txn_date"))
        if dates is None
        else lake.settlements.read_days(dates)
    )
    unchanged = ledger.select(*resolved.columns).join(
        broadcast_if_small(resolved.select("txn_id")), "txn_id", "left_anti"
    )
    return unchanged.unionByName(released)


def quarantine(ledger: DataFrame, lake: Lake, dates: Collection[date | None]) -> None:
    """Overwrite ``dates`` in the quarantine table with the ledger's invalid rows. A None date denotes undated rows.

    Undated rows don't belong to any run date, so they replace only existing rows with the same ``txn_id``.
    """
    table = lake.quarantine
    non_null_dates = [day for day in dates if day]
    if None not in dates:
        table.replace_days(filter_invalid(ledger), non_null_dates)
        return
    undated = ledger.filter(F.col("txn_date").isNull())
    table.update(
        [*table.layout.folders_of_days(non_null_dates), UNDATED_PERIOD],
        lambda df: df.filter(~is_in_dates("txn_date", non_null_dates)).join(
            undated, "txn_id", "left_anti"
        ),
        filter_invalid(ledger),
    )


def _record_applied_rates(
    rate_sheets: DataFrame, dates: Collection[date], lake: Lake, table: Table
) -> None:
    """Record the hash of the rate sheet used for each date of the SGD table, so restatements can detect changes."""
    if dates and table.path == lake.processed(REPORTING_CURRENCY).path:
        published = date_spine(lake.spark, min(dates), max(dates), "txn_date").filter(
            is_in_dates("txn_date", dates)
        )
        applied_rates = published.join(
            compute_sheet_hashes(rate_sheets), "txn_date", "left"
        )
        lake.applied_rates.replace_days(
            applied_rates.withColumn("landing_id", F.lit(None).cast("bigint")), dates
        )
