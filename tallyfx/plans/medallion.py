"""Ingest delivered CSV files as typed rows and build the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.dates import month_start
from tallyfx.operators.conversion import to_currency
from tallyfx.operators.reports import PERIOD_TOTALS_SCHEMA, compute_period_totals
from tallyfx.operators.validation import ACCEPTED, filter_accepted, filter_invalid
from tallyfx.schemas import (
    POSTING_COLUMNS,
    REPORTING_CURRENCY,
    TYPED_POSTING_SCHEMA,
    VALIDATION_RESULT_SCHEMA,
    build_converted_amounts_schema,
)
from tallyfx.sinks.catalog import crawl
from tallyfx.sinks.folders import ScratchFolder
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_date
from tallyfx.sources.ledger_csv import PARSED_LINES_SCHEMA, read_deliveries
from tallyfx.sources.rate_folder import sheet_snapshot


def ingest(csv_folder: str, lake: Lake) -> DataFrame:
    """Parse a folder of CSV files once and return the persisted result.

    Typed rows go to ``ingested/kind=typed``, and corrupt records go to ``ingested/kind=corrupt`` with their raw text.
    """
    output_path = lake.folder("ingested")
    kind = F.when(F.col("corrupt_line").isNull(), "typed").otherwise("corrupt")
    writer = (
        read_deliveries(lake.spark, csv_folder)
        .withColumn("kind", kind)
        .write.partitionBy("kind")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        output_path
    )
    return lake.spark.read.schema(f"{PARSED_LINES_SCHEMA}, kind STRING").parquet(
        output_path
    )


class MedallionPipeline:
    """Builds the medallion layers from a folder of CSV files. Each is rebuilt from the persisted upstream layer.

    Bronze holds the deduplicated accepted rows, silver adds their SGD amounts, and gold holds monthly totals.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self.quarantine = lake.table(
            "layers/quarantine", f"{TYPED_POSTING_SCHEMA}, {VALIDATION_RESULT_SCHEMA}"
        )
        self.bronze = lake.table(
            "layers/bronze", TYPED_POSTING_SCHEMA, by_date("txn_date")
        )
        self.silver = lake.table(
            "layers/silver",
            f"{TYPED_POSTING_SCHEMA}, {build_converted_amounts_schema(REPORTING_CURRENCY)}",
            by_date("txn_date"),
        )
        self.gold = lake.table(
            "layers/gold", f"month_start DATE, {PERIOD_TOTALS_SCHEMA}"
        )

    def build(self, csv_folder: str, rate_folder: str, name_prefix: str) -> None:
        """Build bronze, silver and gold, and register each in the catalog as ``<name_prefix>_<layer>``."""
        self.build_bronze(csv_folder)
        self.build_silver(rate_folder)
        self.build_gold()
        for layer, table in {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": self.gold,
        }.items():
            crawl(table, f"{name_prefix}_{layer}")

    def build_bronze(self, csv_folder: str) -> None:
        """Ingest the CSV files, drop exact duplicates, write accepted rows to bronze and quarantine the rest."""
        typed = (
            ingest(csv_folder, self._lake)
            .filter(F.col("kind") == "typed")
            .select(*POSTING_COLUMNS)
        )
        with ScratchFolder(self._lake.spark) as scratch:
            postings = scratch.save(typed.distinct())
            self.quarantine.overwrite(filter_invalid(postings))
            self.bronze.overwrite(filter_accepted(postings))

    def build_silver(self, rate_folder: str) -> None:
        """Convert bronze amounts to SGD using the documents in the rate folder."""
        with sheet_snapshot(self._lake.spark, rate_folder) as rate_sheets:
            self.silver.overwrite(to_currency(self.bronze.read(), rate_sheets))

    def build_gold(self) -> None:
        """Aggregate silver totals and quarantined row counts by month."""
        silver = self.silver.read().withColumn("status", F.lit(ACCEPTED))
        combined = silver.unionByName(self.quarantine.read(), allowMissingColumns=True)
        self.gold.overwrite(compute_period_totals(combined, month_start()))
