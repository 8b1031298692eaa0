"""Log-structured tables whose writes scale with batch size and whose file count is bounded by compaction."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.sinks.folders import ScratchFolder, exists, glob_paths
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import UNPARTITIONED, PartitionLayout

SLOTS = 16
_COMPACTED_SLOT = 0


class BatchLog:
    """A table with idempotent batch writes: a retried batch overwrites its own rows.

    Each partition has ``SLOTS`` subdirectories, assigned to batches round-robin. If a batch's slot holds an earlier
    batch, all earlier rows in that partition are first compacted into slot 0, applying ``combine`` if it is given.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: str,
        layout: PartitionLayout = UNPARTITIONED,
        sort_by: tuple[str, ...] = (),
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.table = lake.table(
            name,
            f"{schema}, batch_id BIGINT, slot INT",
            layout.then_by("slot"),
            sort_by,
        )
        self.path = self.table.path
        self.layout = layout
        self._combine = combine

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch, using the next ID by default. IDs must increase, and a retry must reuse the failed ID."""
        self.table.recover()
        batch_id = self._next_batch_id() if batch_id is None else batch_id
        slot = batch_id % SLOTS + 1
        is_earlier_batch = F.col("batch_id") < batch_id
        batch_df = _with_batch_columns(df, batch_id, slot)
        if not glob_paths(
            self.table.spark,
            self.path,
            "*/" * len(self.layout.columns) + f"slot={slot}",
        ):
            self.table.append(batch_df)
            return
        with ScratchFolder(self.table.spark) as scratch:
            # Materialize the batch first, since it may depend on files that compaction replaces.
            batch_df = scratch.save(batch_df.select(*self.table.columns))
            partitions_to_compact = self.partitions_of(
                self.table.read(self.table.partitions_of(batch_df)).filter(
                    is_earlier_batch
                )
            )
            slot_paths = [
                path
                for path in self.table.stored_partitions()
                if path.rpartition("/")[0] in partitions_to_compact
            ]
            self.table.update(
                slot_paths,
                lambda stored_df: _with_batch_columns(
                    self._combine(stored_df.filter(is_earlier_batch)),
                    -1,
                    _COMPACTED_SLOT,
                ),
            )
            self.table.replace(batch_df)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows belong to, without the slot level."""
        return [
            path.rpartition("/")[0]
            for path in self.table.partitions_of(
                _with_batch_columns(df, -1, _COMPACTED_SLOT)
            )
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all batches, optionally limited to the given partitions. ``combine`` may not have been applied yet."""
        return self.table.read(partitions).drop("batch_id", "slot")

    def read_days(
        self, days: Collection[date], before_batch: int | None = None
    ) -> DataFrame:
        """Read the rows for the given dates, optionally only from batches earlier than ``before_batch``."""
        self.table.recover()
        df = self.table.read_days(days)
        return (
            df if before_batch is None else df.filter(F.col("batch_id") < before_batch)
        ).drop("batch_id", "slot")

    def _next_batch_id(self) -> int:
        uncompacted_df = self.table.read().filter(F.col("slot") != _COMPACTED_SLOT)
        return uncompacted_df.agg(F.zeroifnull(F.max("batch_id") + 1)).first()[0]


class UpsertLog:
    """A merge-on-read table that exposes the latest row per key and partition. Changes append rows or tombstones."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: str,
        layout: PartitionLayout,
        keys: Sequence[str],
    ):
        self._log = BatchLog(
            lake, name, f"{schema}, removed BOOLEAN", layout, combine=self._current
        )
        self.path = self._log.path
        self.layout = layout
        self._keys = [*layout.columns, *keys]
        self.columns = self._log.read(()).drop("removed").columns

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._log.table.overwrite(
            _with_batch_columns(
                df.withColumn("removed", F.lit(False)), -1, _COMPACTED_SLOT
            )
        )

    def put(self, df: DataFrame, instead_of: DataFrame) -> None:
        """Upsert the rows, and delete any others that ``instead_of`` identifies by key and partition source column."""
        if not exists(df.sparkSession, self.path):
            self.overwrite(df)
            return
        upserts_df = df.withColumn("removed", F.lit(False))
        tombstones_df = instead_of.withColumn("removed", F.lit(True))
        self._log.add(upserts_df.unionByName(tombstones_df, allowMissingColumns=True))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows belong to."""
        return self._log.partitions_of(df)

    def recover(self) -> None:
        """Complete any compaction that was interrupted in an earlier run."""
        self._log.table.recover()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        return self._current(self._log.table.read(partitions)).select(*self.columns)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        df = stored_df.selectExpr("*", *self.layout.expressions)
        compacted_df = df.filter(F.col("slot") == _COMPACTED_SLOT)
        uncompacted_df = df.filter(F.col("slot") != _COMPACTED_SLOT)
        latest_first_window = Window.partitionBy(*self._keys).orderBy(
            F.desc("batch_id"), "removed"
        )
        latest_df = uncompacted_df.withColumn(
            "age", F.row_number().over(latest_first_window)
        ).filter("age = 1 AND NOT removed")
        return compacted_df.join(uncompacted_df, self._keys, "left_anti").unionByName(
            latest_df.drop("age")
        )


def _with_batch_columns(df: DataFrame, batch_id: int, slot: int) -> DataFrame:
    return df.withColumns(
        {"batch_id": F.lit(batch_id).cast("bigint"), "slot": F.lit(slot)}
    )
