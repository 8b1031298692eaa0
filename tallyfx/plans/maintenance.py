"""Table maintenance after append-only loads: deduplication, small-file compaction and schema drift migration."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from tallyfx.functions.dates import ledger_date
from tallyfx.functions.money import whole_number
from tallyfx.operators.skew import OrderedBlocks
from tallyfx.schemas import TYPED_ENTRIES_SCHEMA
from tallyfx.sinks.folders import exists, glob_paths, materialize
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_month
from tallyfx.sinks.table import Table

ROWS_PER_FILE = 1_000_000

_TIMESTAMP_FORMAT_OPTIONS = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


def deduplicate_table(table: Table) -> DataFrame:
    """Deduplicate each partition of a date-partitioned table by ``txn_id``, rewriting only those with duplicates.

    Returns one row per stored date, with its row counts before and after and whether it was repaired.
    """
    table.recover()
    counts_before = materialize(
        table.read()
        .groupBy("txn_date")
        .agg(
            F.count("*").alias("rows_before"),
            (F.count_distinct("txn_id") < F.count("*")).alias("repaired"),
        )
    )
    affected_dates = [
        row.txn_date for row in counts_before.filter("repaired").collect()
    ]
    table.update(
        table.layout.folders_of_days(affected_dates),
        lambda df: df.dropDuplicates(["txn_date", "txn_id"]),
    )
    counts_after = (
        table.read_days(affected_dates)
        .groupBy("txn_date")
        .agg(F.count("*").alias("rows_after"))
    )
    return counts_before.join(counts_after, "txn_date", "left").select(
        "txn_date",
        "rows_before",
        F.coalesce("rows_after", "rows_before").alias("rows_after"),
        "repaired",
    )


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Compact partitions with excess files into as few files as possible, and return the partition names.

    The original files are removed only after the compacted copy is verified against them. Streaming file sink output
    is not supported, because its commit log references files by name.
    """
    if exists(table.spark, f"{table.path}/_spark_metadata"):
        raise ValueError(f"{table.path} is written by a stream")
    compacted = CompactedTable(
        table.spark,
        table.path,
        table.schema,
        table.layout,
        table.sort_by,
        rows_per_file,
    )
    compacted.recover()
    num_files = count_files_per_partition(table)
    checksums = _compute_partition_checksums(
        table,
        table.read([name for name, count in num_files.items() if name and count > 1]),
    )
    fragmented = {
        name: stats
        for name, stats in checksums.items()
        if num_files[name] > math.ceil(stats[0] / rows_per_file)
    }

    def verify_checksums(df: DataFrame) -> None:
        if _compute_partition_checksums(table, df) != fragmented:
            raise RuntimeError(f"the compacted copy of {table.path} differs from it")

    compacted.update(list(fragmented), lambda df: df, verify=verify_checksums)
    return sorted(fragmented)


def count_files_per_partition(table: Table) -> Counter[str]:
    """Return the number of data files in each partition."""
    files = glob_paths(
        table.spark, table.path, "*=*/" * len(table.layout.columns) + "[!_.]*"
    )
    return Counter(file.rpartition("/")[0] for file in files)


def repartition_for_compaction(
    df: DataFrame, keys: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Repartition each key's rows into file-sized chunks, so parallel tasks write as few files as possible."""
    blocks = OrderedBlocks(
        df.withColumn("_hash", F.xxhash64(F.to_json(F.struct("*")))), keys, ["_hash"]
    )
    numbered = blocks.running(blocks.rows, _number=(F.sum, F.lit(1)))
    return numbered.repartition(*keys, F.ceil(F.col("_number") / rows_per_file)).select(
        *df.columns
    )


@dataclass(frozen=True)
class CompactedTable(Table):
    """A table that writes each partition to as few files as possible, with at most ``rows_per_file`` rows per file."""

    rows_per_file: int = ROWS_PER_FILE

    def arrange(self, df: DataFrame) -> DataFrame:
        partition_cols = list(self.layout.columns)
        repartitioned = repartition_for_compaction(
            self._with_partition_columns(df), partition_cols, self.rows_per_file
        )
        return repartitioned.sortWithinPartitions(*partition_cols, *self.sort_by)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        super()._write(df, mode, maxRecordsPerFile=str(self.rows_per_file), **options)


def _compute_partition_checksums(
    table: Table, df: DataFrame
) -> dict[str, tuple[int, Decimal]]:
    """Return the row count and checksum of each partition."""
    checksum = F.shiftright(
        F.xxhash64(F.to_json(F.struct(*table.columns), _TIMESTAMP_FORMAT_OPTIONS)), 8
    ).cast("decimal(18, 0)")
    row_checksums = df.select(
        checksum.alias("_checksum"), *map(F.expr, table.layout.expressions)
    )
    stats = row_checksums.groupBy(table.layout.folder_name()).agg(
        F.count("*"), F.sum("_checksum")
    )
    return {partition: (count, total) for partition, count, total in stats.collect()}


def group_partitions_by_schema(
    spark: SparkSession, folder: str, depth: int = 1
) -> dict[StructType, list[str]]:
    """Group the partition paths ``depth`` levels below a Parquet folder by their files' merged schema."""
    paths_by_schema: dict[StructType, list[str]] = {}
    for partition in glob_paths(spark, folder, "/".join(["*=*"] * depth)):
        path = f"{folder}/{partition}"
        paths_by_schema.setdefault(
            spark.read.parquet(path, mergeSchema=True).schema, []
        ).append(path)
    return paths_by_schema


def migrate_drifted_partitions(folder: str, lake: Lake, depth: int = 1) -> Table:
    """Copy a ledger folder with schema drift across partitions into a single table with the declared types.

    ``stored_as`` records whether ``value_date`` was originally a date or a string. Raises ``RuntimeError`` if the
    source and target row counts differ.
    """
    table = lake.table(
        "migrated", f"{TYPED_ENTRIES_SCHEMA}, stored_as STRING", by_month("txn_date")
    )
    paths_by_schema = group_partitions_by_schema(lake.spark, folder, depth)
    dfs = (
        _to_declared_types(lake.spark.read.schema(schema).parquet(*paths))
        for schema, paths in paths_by_schema.items()
    )
    combined = reduce(DataFrame.unionByName, dfs, table.read(()))
    table.overwrite(combined)
    expected_count = combined.count()
    migrated_count = table.read().count()
    if migrated_count != expected_count:
        raise RuntimeError(
            f"{folder} holds {expected_count} rows, but {migrated_count} were migrated"
        )
    return table


def _to_declared_types(df: DataFrame) -> DataFrame:
    source_types = {field.name: field.dataType for field in df.schema}
    is_date_type = isinstance(source_types.get("value_date"), DateType)

    def normalize_column(name: str) -> Column:
        if name not in source_types:
            return F.lit(None)
        if name == "value_date" and not is_date_type:
            return ledger_date(F.col(name))
        if name == "chq_no" and not isinstance(source_types[name], IntegralType):
            return whole_number(F.col(name).try_cast("double"))
        return F.col(name)

    fields = StructType.fromDDL(TYPED_ENTRIES_SCHEMA)
    typed_cols = (
        normalize_column(field.name).cast(field.dataType).alias(field.name)
        for field in fields
    )
    return df.select(
        *typed_cols, F.lit("date" if is_date_type else "text").alias("stored_as")
    )
