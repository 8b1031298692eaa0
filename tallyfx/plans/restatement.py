"""Restate the processed table when a date's rate file is replaced."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.dates import is_in_dates
from tallyfx.operators.conversion import to_currency
from tallyfx.operators.rates import (
    filter_dated_files,
    build_file_sheets,
    get_latest_landings,
    build_rate_lookup,
    compute_sheet_hashes,
)
from tallyfx.operators.skew import broadcast_if_small
from tallyfx.plans.normalization import normalize
from tallyfx.schemas import REPORTING_CURRENCY, SIDES
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_date

_AMOUNT_COLUMNS = [f"{side}_sgd" for side in SIDES]


class Restatement:
    """Keeps the SGD table in sync with the latest rate files, with an audit trail of old and new amounts."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self.processed = lake.processed(REPORTING_CURRENCY)
        self.applied = lake.applied_rates
        amounts_ddl = ", ".join(
            f"{prefix}_{name} DOUBLE"
            for prefix in ("old", "new")
            for name in _AMOUNT_COLUMNS
        )
        self.trail = lake.table(
            "restatement/trail",
            f"txn_id BIGINT, txn_date DATE, {amounts_ddl}, landing_id BIGINT",
            by_date("txn_date").then_by("landing_id"),
        )

    def fill(self, ledger: DataFrame, landings: DataFrame) -> None:
        """Process the ledger with the rate files landed so far, and record the landing used for each date."""
        normalize(ledger, build_rate_lookup(landings), self._lake, REPORTING_CURRENCY)
        self.applied.overwrite(_get_current_landings(landings))

    def restate(self, landings: DataFrame) -> list[date]:
        """Recompute the converted amounts for dates whose latest landing has changed, and return those dates.

        Dates published from a rate folder have no landing ID, so they are compared by rate sheet hash instead.
        """
        self.processed.recover()
        self.applied.recover()
        applied = self.applied.read().toDF("applied_date", "applied_hash", "applied_id")
        is_unchanged = F.coalesce(
            F.col("landing_id") == F.col("applied_id"),
            F.equal_null("sheet_hash", "applied_hash"),
        )
        changed = _get_current_landings(landings).join(
            applied, (F.col("txn_date") == applied.applied_date) & is_unchanged, "anti"
        )
        published = set(self.processed.stored_partitions())
        pending = [
            row
            for row in changed.drop("sheet_hash").collect()
            if f"txn_date={row.txn_date}" in published
        ]
        dates = sorted(row.txn_date for row in pending)
        rate_sheets = build_rate_lookup(landings)

        # An interrupted run may have restated a date already. Its audit trail was written first and has the original values.
        audited = set(self.trail.stored_partitions())
        unaudited_dates = [
            day
            for day, landing_id in pending
            if f"txn_date={day}/landing_id={landing_id}" not in audited
        ]
        before = self.processed.read_days(unaudited_dates).withColumnsRenamed(
            {name: f"old_{name}" for name in _AMOUNT_COLUMNS}
        )
        after = to_currency(before, rate_sheets).withColumnsRenamed(
            {name: f"new_{name}" for name in _AMOUNT_COLUMNS}
        )
        self.trail.replace(after.join(broadcast_if_small(changed), "txn_date"))

        self.processed.update(
            self.processed.layout.folders_of_days(dates),
            lambda df: to_currency(df, rate_sheets),
        )
        self.applied.replace_days(
            _get_current_landings(landings).filter(is_in_dates("txn_date", dates)),
            dates,
        )
        return dates


def _get_current_landings(landings: DataFrame) -> DataFrame:
    latest = filter_dated_files(get_latest_landings(landings)).select(
        F.col("rate_date").alias("txn_date"), "landing_id"
    )
    return latest.join(
        compute_sheet_hashes(build_file_sheets(landings)), "txn_date", "left"
    )
