"""Ingest CSV files into the raw ledger, the source for all downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfx.operators.skew import OrderedBlocks
from tallyfx.schemas import LEDGER_ENTRIES_SCHEMA
from tallyfx.sinks.batch_log import BatchLog
from tallyfx.sinks.folders import ScratchFolder, exists
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import UNPARTITIONED
from tallyfx.streaming.job import MergingJob

IMPORTED = "imported"

_RECORDS_SCHEMA = (
    f"{LEDGER_ENTRIES_SCHEMA}, corrupt_line STRING, status STRING, file_path STRING"
)


class DeliveryImport(MergingJob):
    """Ingests records into the raw ledger, deduplicating by ``txn_id`` across files and batches.

    Rejected records are quarantined with a ``status`` of ``corrupt``, ``unnumbered`` or ``repeated``. For duplicates
    within a batch, the first record by file path and line text is kept. A complete ledger partition is never
    rewritten, so downstream jobs can read the ledger as a stream.
    """

    name = "imported"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        layout = UNPARTITIONED.then_by("batch_id")
        self.ledger = self.lake.table(
            "ledger",
            f"{LEDGER_ENTRIES_SCHEMA}, batch_id BIGINT",
            layout,
            sort_by=("txn_id",),
        )
        self.quarantine = BatchLog(self.lake, "quarantine", _RECORDS_SCHEMA)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self.lake.spark) as scratch:
            status_df = scratch.save(
                self._with_status(scratch.save(batch_df), batch_id).to(
                    StructType.fromDDL(_RECORDS_SCHEMA)
                )
            )
            self.quarantine.add(status_df.filter(F.col("status") != IMPORTED), batch_id)
            new_df = status_df.filter(F.col("status") == IMPORTED).withColumn(
                "batch_id", F.lit(batch_id)
            )
            partition = f"batch_id={batch_id}"
            partition_exists = exists(
                self.lake.spark, f"{self.ledger.path}/{partition}"
            )
            if (
                not partition_exists
                or self.ledger.read([partition]).count() < new_df.count()
            ):
                self.ledger.replace(new_df)

    def result(self) -> DataFrame:
        imported_df = (
            self.ledger.read().drop("batch_id").withColumn("status", F.lit(IMPORTED))
        )
        return (
            self.quarantine.read()
            .drop("file_path")
            .unionByName(imported_df, allowMissingColumns=True)
        )

    def _with_status(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        # IDs are mostly increasing, so a range filter lets the scan skip nearly all of the ledger.
        min_id, max_id = records_df.agg(F.min("txn_id"), F.max("txn_id")).first()
        stored_df = self.ledger.read().filter(
            (F.col("batch_id") < batch_id) & F.col("txn_id").between(min_id, max_id)
        )
        txn_blocks = OrderedBlocks(records_df, ["txn_id"], ["file_path", "line"])
        status = (
            F.when(F.isnotnull("corrupt_line"), "corrupt")
            .when(F.isnull("txn_id"), "unnumbered")
            .when(F.col("is_known") | (F.col("copy") > 1), "repeated")
            .otherwise(IMPORTED)
        )
        return (
            txn_blocks.running(txn_blocks.rows, copy=(F.sum, F.lit(1)))
            .join(
                stored_df.select("txn_id", F.lit(True).alias("is_known")),
                "txn_id",
                "left",
            )
            .withColumn("status", status)
        )
