"""Convert the ledger feed to SGD, restating amounts when late or updated rate files arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.rows import last_row
from tallyfx.operators.conversion import to_currency
from tallyfx.operators.rates import (
    LANDING_ORDER,
    filter_dated_files,
    parse_rate_documents,
    to_rate_sheets,
)
from tallyfx.operators.skew import broadcast_if_small
from tallyfx.operators.validation import (
    filter_accepted,
    filter_invalid,
    cast_to_declared_types,
)
from tallyfx.schemas import RATE_FILES_SCHEMA, REPORTING_CURRENCY, SIDES
from tallyfx.sinks.batch_log import BatchLog
from tallyfx.sinks.folders import ScratchFolder, cached
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_year
from tallyfx.streaming.job import MergingJob

_AUDIT_TRAIL_SCHEMA = "stored_in INT, first_withdrawal_sgd DOUBLE, first_deposit_sgd DOUBLE, converted_in INT, landing_id BIGINT"


class RateRestatementJob(MergingJob):
    """Writes accepted rows in SGD on arrival and restates a date whenever its latest rate file changes.

    Ledger rows and rate file landings share one query, so a landing triggers a micro-batch even without new ledger
    rows. Each row records its initial SGD amounts, the cycles (1-based batch numbers) in which it was inserted and
    last converted, and the ``landing_id`` used.
    """

    name = "followed_rates"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        base_table = lake.processed(REPORTING_CURRENCY)
        self.processed = BatchLog(
            self.lake,
            "processed",
            f"{base_table.schema}, {_AUDIT_TRAIL_SCHEMA}",
            base_table.layout,
        )
        self.quarantine = BatchLog(self.lake, "quarantine", lake.quarantine.schema)
        self.landings = self.lake.table(
            "landings",
            f"rate_date DATE, {RATE_FILES_SCHEMA}, cycle INT",
            by_year("rate_date"),
        )

    def prepare(self, ledger_df: DataFrame, landings_df: DataFrame) -> DataFrame:
        return ledger_df.unionByName(
            filter_dated_files(landings_df), allowMissingColumns=True
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        cycle = batch_id + 1
        with cached(batch_df), ScratchFolder(self.lake.spark) as scratch:
            changed_days = self._take_landings(
                batch_df.filter(F.isnotnull("landing_id")), cycle
            )
            latest_df = self.landings.read()
            parsed_df = to_rate_sheets(parse_rate_documents(latest_df, "body"))
            sheets_df = latest_df.select("rate_date", "landing_id").join(
                parsed_df, "rate_date", "left"
            )
            sheets_df = broadcast_if_small(scratch.save(sheets_df))

            def convert_amounts(df: DataFrame) -> DataFrame:
                return to_currency(df.drop("landing_id"), sheets_df).withColumn(
                    "converted_in", F.lit(cycle)
                )

            self.processed.table.update(
                self.processed.layout.folders_of_days(changed_days), convert_amounts
            )
            ledger_df = batch_df.filter(F.isnull("landing_id"))
            self.quarantine.add(filter_invalid(ledger_df), batch_id)
            audit_cols = {"stored_in": F.lit(cycle)} | {
                f"first_{side}_sgd": F.col(f"{side}_sgd") for side in SIDES
            }
            self.processed.add(
                convert_amounts(
                    cast_to_declared_types(filter_accepted(ledger_df))
                ).withColumns(audit_cols),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.processed.read()

    def _take_landings(self, landings_df: DataFrame, cycle: int) -> list[date]:
        """Upsert the latest landing per date and return the dates changed by this cycle, even on a retry."""
        incoming_df = landings_df.withColumn("cycle", F.lit(cycle)).select(
            *self.landings.columns
        )

        def merge_latest(stored_df: DataFrame) -> DataFrame:
            df = stored_df.unionByName(
                incoming_df.join(stored_df, "landing_id", "left_anti")
            )
            return (
                df.groupBy("rate_date")
                .agg(last_row(df.columns, LANDING_ORDER).alias("last"))
                .select("last.*")
            )

        partitions = self.landings.partitions_of(incoming_df)
        self.landings.update(partitions, merge_latest)
        changed_df = self.landings.read(partitions).filter(F.col("cycle") == cycle)
        return [row.rate_date for row in changed_df.select("rate_date").collect()]
