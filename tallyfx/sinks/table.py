"""A Parquet table with a declared schema and partition-level writes."""

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfx.functions.dates import is_in_dates
from tallyfx.session import default_settings
from tallyfx.sinks.folders import (
    ScratchFolder,
    exists,
    limit_listing_parallelism,
    glob_paths,
    read_text_file,
    write_text_file,
)
from tallyfx.sinks.layouts import UNPARTITIONED, PartitionLayout

# Readers skip names that start with an underscore.
_STAGING = "_staged"
# Check up to this many partitions individually to avoid listing the whole table.
_PARTITION_COUNT_THRESHOLD = 32


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table. Partitions are identified by relative path, e.g. ``txn_date=2024-03-09``."""

    spark: SparkSession
    path: str
    schema: str
    layout: PartitionLayout = UNPARTITIONED
    sort_by: Sequence[str] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the declared schema."""
        return StructType.fromDDL(self.schema).names

    def stored_partitions(self, depth: int | None = None) -> list[str]:
        """List existing partitions at the given depth, or leaf partitions by default."""
        partition_cols = list(self.layout.columns)[:depth]
        return glob_paths(
            self.spark, self.path, "/".join(f"{name}=*" for name in partition_cols)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        values_df = df.selectExpr(*self.layout.expressions).distinct()
        return sorted(
            folder
            for (folder,) in values_df.select(self.layout.folder_name()).collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or the given partitions without listing the others. Missing paths are treated as empty."""
        if partitions is None:
            paths = [self.path] if exists(self.spark, self.path) else []
        else:
            paths = [f"{self.path}/{folder}" for folder in self._present(partitions)]
        with limit_listing_parallelism(self.spark):
            reader = self.spark.read.schema(self.schema)
            df = (
                reader.option("basePath", self.path).parquet(*paths)
                if paths
                else reader.parquet()
            )
        return df.select(*self.columns)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given dates."""
        return self.read(self.layout.folders_of_days(days)).filter(
            is_in_dates(self.layout.date_column, days)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Unlike the other writes, this is not idempotent: a retry creates duplicates."""
        self._write(df, "append")

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and keep the others.

        Any partition listed in ``partitions`` that receives no rows is truncated. ``df`` must not be derived from
        this table; use ``update`` in that case.
        """
        self.recover()
        self._publish(df, partitions)

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Replace the rows for the given dates with ``df``, keeping all other dates."""
        partitions = self.layout.folders_of_days(days)
        if self.layout.one_folder_per_day:
            self.replace(df, partitions)
        else:
            self.update(
                partitions,
                lambda stored_df: stored_df.filter(
                    ~is_in_dates(self.layout.date_column, days)
                ),
                df,
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with matching keys in the affected partitions."""
        self.update(
            self.partitions_of(df),
            lambda stored_df: stored_df.join(df, list(keys), "left_anti"),
            df,
        )

    def upsert_mostly_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Like ``upsert``, but append to partitions with no matching keys instead of rewriting them.

        A retry matches the keys that an interrupted run appended, so the operation is idempotent.
        """
        self.recover()
        affected = self.partitions_of(df)
        conflicting = self.partitions_of(
            self.read(affected).join(df, list(keys), "left_semi")
        )
        source_df = self._with_partition_columns(df)
        has_conflict = self.layout.folder_name().isin(conflicting)
        self.update(
            conflicting,
            lambda stored_df: stored_df.join(df, list(keys), "left_anti"),
            source_df.filter(has_conflict),
        )
        if len(conflicting) < len(affected):
            self.append(source_df.filter(~has_conflict))

    def delete(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Delete rows that match ``df`` on ``keys`` by rewriting the partitions present in ``df``."""
        self.update(
            self.partitions_of(df),
            lambda stored_df: stored_df.join(df, list(keys), "left_anti"),
        )

    def update(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        new_df: DataFrame | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows and adding ``new_df``, if provided.

        Partition overwrites are not atomic, so the full result is staged first, and ``verify`` can raise to reject
        it. If the run is interrupted while publishing the staged data, ``recover`` publishes it again.
        """
        self.recover()
        if not partitions:
            return
        df = transform(self.read(partitions)).select(*self.columns)
        if new_df is not None:
            df = df.union(new_df.select(*self.columns))
        if not self._present(partitions):
            self._publish(df, ())
            return
        with ExitStack() as cleanup_stack:
            staging = cleanup_stack.enter_context(
                ScratchFolder(self.spark, inside=f"{self.path}/{_STAGING}")
            )
            staged_df = staging.save(df, "rows")
            if verify:
                verify(staged_df)
            write_text_file(
                self.spark, f"{staging.path}/ready", json.dumps(list(partitions))
            )
            cleanup_stack.pop_all()
        self._publish(staged_df, partitions)
        write_text_file(self.spark, f"{staging.path}/published", "")
        staging.remove()

    def recover(self) -> None:
        """Complete any update that an earlier run staged but did not fully publish."""
        for marker in glob_paths(self.spark, self.path, f"{_STAGING}/*/ready"):
            folder = f"{self.path}/{marker.removesuffix('/ready')}"
            if not exists(self.spark, f"{folder}/published"):
                partitions = json.loads(read_text_file(self.spark, f"{folder}/ready"))
                self._publish(
                    self.spark.read.schema(self.schema).parquet(f"{folder}/rows"),
                    partitions,
                )
                write_text_file(self.spark, f"{folder}/published", "")

    def staged_copies(self) -> dict[str, DataFrame]:
        """Return data staged by interrupted runs, keyed by folder. The folders are safe to delete after ``recover``."""
        paths = (
            f"{self.path}/{path}"
            for path in glob_paths(self.spark, self.path, f"{_STAGING}/*/rows")
        )
        return {
            path.removesuffix("/rows"): self.spark.read.schema(self.schema).parquet(
                path
            )
            for path in paths
        }

    def arrange(self, df: DataFrame) -> DataFrame:
        """Select the table's columns, then rebalance and sort the rows for writing."""
        partition_cols = list(self.layout.columns)
        df = self._with_partition_columns(df)
        if partition_cols:
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        return (
            df.sortWithinPartitions(*partition_cols, *self.sort_by)
            if self.sort_by
            else df
        )

    def _present(self, partitions: Collection[str]) -> list[str]:
        if len(partitions) <= _PARTITION_COUNT_THRESHOLD:
            return sorted(
                folder
                for folder in set(partitions)
                if exists(self.spark, f"{self.path}/{folder}")
            )
        depths = {folder.count("/") + 1 for folder in partitions}
        return sorted(
            {folder for depth in depths for folder in self.stored_partitions(depth)}
            & set(partitions)
        )

    def _files_in(self, partitions: Collection[str]) -> set[str]:
        if not (existing := self._present(partitions)):
            return set()
        depth = len(self.layout.columns)
        patterns = (
            folder + "/*" * (depth - folder.count("/") - 1) + "/[!_.]*"
            for folder in existing
        )
        return set(glob_paths(self.spark, self.path, *patterns))

    def _publish(self, df: DataFrame, partitions: Collection[str]) -> None:
        previous_files = self._files_in(partitions)
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        stale_files = previous_files and previous_files & self._files_in(partitions)
        for folder in sorted({file.rpartition("/")[0] for file in stale_files}):
            self.read(()).drop(*self.layout.columns).write.mode("overwrite").parquet(
                f"{self.path}/{folder}"
            )

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        data_cols = (
            f"`{name}`" for name in self.columns if name not in self.layout.columns
        )
        return df.selectExpr(*data_cols, *self.layout.expressions)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        # Opening a file has a fixed cost regardless of its size, so spread even small writes across all cores.
        with default_settings(
            df.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"},
        ):
            self.arrange(df).write.mode(mode).options(**options).partitionBy(
                *self.layout.columns
            ).parquet(self.path)
