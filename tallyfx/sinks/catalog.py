"""Registration of Parquet directories as external tables, so that SQL can query them by name."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tallyfx.sinks.folders import limit_listing_parallelism, glob_paths
from tallyfx.sinks.layouts import PartitionLayout
from tallyfx.sinks.table import Table

_PARTITIONS_PER_STATEMENT = 1000


class SchemaConflictError(ValueError):
    """Raised when a column's type differs between two files, or between the files and the catalog."""


def discover_table(spark: SparkSession, path: str) -> Table | None:
    """Return the table in a Parquet directory with the merged schema of all files, or None if it has no data yet."""
    leaf_dir, partition_columns = path, {}
    while partition_dirs := glob_paths(spark, leaf_dir, "*=*"):
        column = partition_dirs[-1].partition("=")[0]
        leaf_dir, partition_columns[column] = f"{leaf_dir}/{partition_dirs[-1]}", column
    if not (
        files := glob_paths(spark, path, "*=*/" * len(partition_columns) + "*.parquet")
    ):
        return None
    return Table(
        spark,
        path,
        _infer_merged_schema(spark, path, files, whole=True).toDDL(),
        PartitionLayout(partition_columns),
    )


def crawl(table: Table, table_name: str) -> list[str]:
    """Create the external table or add its missing columns, then register and return its new partitions.

    Columns no longer present in the files are kept. ``SchemaConflictError`` is raised before any change is made.
    """
    spark = table.spark
    quoted_name = _quote_identifier(table_name)
    if not spark.catalog.tableExists(quoted_name):
        partitioning = (
            f"PARTITIONED BY ({', '.join(table.layout.columns)})"
            if table.layout.columns
            else ""
        )
        spark.sql(
            f"CREATE TABLE {quoted_name} ({table.schema}) USING parquet {partitioning} LOCATION {_quote_literal(table.path)}"
        )
    else:
        # Partition column types are only inferred from directory names, so exclude them from the conflict check.
        data_schema = StructType(
            [
                field
                for field in StructType.fromDDL(table.schema)
                if field.name not in table.layout.columns
            ]
        )
        if new_fields := _find_new_fields(spark.table(quoted_name).schema, data_schema):
            spark.sql(
                f"ALTER TABLE {quoted_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
    new_partitions = []
    if table.layout.columns:
        registered_partitions = set(list_registered_partitions(spark, table_name))
        new_partitions = [
            partition
            for partition in table.stored_partitions()
            if partition not in registered_partitions
        ]
    for start in range(0, len(new_partitions), _PARTITIONS_PER_STATEMENT):
        clauses = (
            _build_partition_clause(table, partition)
            for partition in new_partitions[start : start + _PARTITIONS_PER_STATEMENT]
        )
        spark.sql(f"ALTER TABLE {quoted_name} ADD IF NOT EXISTS {' '.join(clauses)}")
    spark.catalog.refreshTable(quoted_name)
    return new_partitions


def list_registered_partitions(spark: SparkSession, table_name: str) -> list[str]:
    """Return the partitions registered in the catalog for a table."""
    return [
        row.partition
        for row in spark.sql(
            f"SHOW PARTITIONS {_quote_identifier(table_name)}"
        ).collect()
    ]


def _infer_merged_schema(
    spark: SparkSession, path: str, files: list[str], whole: bool = False
) -> StructType:
    """Merge the Parquet footer schemas on the executors. On failure, bisect the files to find the conflicting column."""
    paths = [path] if whole else [f"{path}/{file}" for file in files]
    try:
        with limit_listing_parallelism(spark):
            return (
                spark.read.option("basePath", path)
                .parquet(*paths, mergeSchema=True)
                .schema
            )
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error) or len(files) == 1:
            raise
    left_schema, right_schema = (
        _infer_merged_schema(spark, path, half)
        for half in (files[: len(files) // 2], files[len(files) // 2 :])
    )
    return StructType([*left_schema, *_find_new_fields(left_schema, right_schema)])


def _find_new_fields(
    existing_schema: StructType, new_schema: StructType
) -> list[StructField]:
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing_schema
    }
    for field in new_schema:
        if (new_type := field.dataType.simpleString()) != existing_types.get(
            field.name.lower(), new_type
        ):
            raise SchemaConflictError(
                f"column {field.name} is both {existing_types[field.name.lower()]} and {new_type}"
            )
    return [field for field in new_schema if field.name.lower() not in existing_types]


def _build_partition_clause(table: Table, partition: str) -> str:
    column_values = (segment.split("=", 1) for segment in partition.split("/"))
    partition_spec = ", ".join(
        f"{column} = {_quote_literal(value)}" for column, value in column_values
    )
    return f"PARTITION ({partition_spec}) LOCATION {_quote_literal(f'{table.path}/{partition}')}"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
