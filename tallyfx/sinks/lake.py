"""Data lake tables shared by the jobs, under one root directory."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from tallyfx.schemas import (
    LEDGER_ENTRIES_SCHEMA,
    TYPED_ENTRIES_SCHEMA,
    VALIDATION_RESULT_SCHEMA,
    build_converted_amounts_schema,
)
from tallyfx.sinks.folders import ScratchFolder
from tallyfx.sinks.layouts import (
    UNPARTITIONED,
    PartitionLayout,
    by_date,
    by_day,
    by_month,
    by_year,
    by_year_month_day,
)
from tallyfx.sinks.table import Table

# Daily runs overwrite a whole daily partition. Multi-date loads write far fewer files with monthly partitions.
QUARANTINE_LAYOUTS = {"day": by_day("txn_date"), "month": by_month("txn_date")}


@dataclass(frozen=True)
class Lake:
    """Storage for job outputs and progress state. The quarantine table's partition layout must never change."""

    spark: SparkSession
    root: str
    quarantine_by: str = "day"

    @classmethod
    def fresh(
        cls, spark: SparkSession, label: str, quarantine_by: str = "month"
    ) -> Self:
        """Create an empty lake in the checkpoint directory. It is deleted when the enclosing ``run_scope`` exits."""
        return cls(spark, ScratchFolder.for_run(spark, label).path, quarantine_by)

    def folder(self, name: str) -> str:
        """Return the path of a directory in the lake."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: str,
        layout: PartitionLayout = UNPARTITIONED,
        sort_by: tuple[str, ...] = (),
    ) -> Table:
        """Return a handle to a table in the lake. The table does not have to exist yet."""
        return Table(self.spark, self.folder(name), schema, layout, sort_by)

    @property
    def rate_folder(self) -> str:
        """The directory holding one raw rate document per date."""
        return self.folder("rate_files")

    @property
    def quarantine(self) -> Table:
        """Rejected and undated rows in raw form, with their validation flags."""
        return self.table(
            "quarantine",
            f"{LEDGER_ENTRIES_SCHEMA}, {VALIDATION_RESULT_SCHEMA}",
            QUARANTINE_LAYOUTS[self.quarantine_by],
        )

    @property
    def settlements(self) -> Table:
        """Rejected rows resolved by a correction. Released rows hold the corrected values; deleted rows only their ID."""
        return self.table("settlements", LEDGER_ENTRIES_SCHEMA, by_month("txn_date"))

    @property
    def applied_rates(self) -> Table:
        """The rate sheet hash and, if known, the landing ID used to convert each date in the SGD table."""
        return self.table(
            "applied_rates",
            "txn_date DATE, sheet_hash BIGINT, landing_id BIGINT",
            by_year("txn_date"),
        )

    @property
    def bronze(self) -> Table:
        """Accepted rows, with the cheque number and value date parsed into typed columns."""
        return self.table(
            "bronze",
            f"{TYPED_ENTRIES_SCHEMA}, year INT, month INT, day INT",
            by_year_month_day("txn_date"),
        )

    def processed(self, target_currency: str | None = None) -> Table:
        """Return the table of accepted rows converted to the target currency (default: each day's base currency)."""
        name = (
            f"processed_{target_currency.lower()}" if target_currency else "processed"
        )
        return self.table(
            name,
            f"{TYPED_ENTRIES_SCHEMA}, {build_converted_amounts_schema(target_currency)}",
            by_date("txn_date"),
        )
