"""Streaming sources for ledger rows and rate messages, and helpers for replaying a table as a stream."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


@dataclass(frozen=True)
class FileFeed:
    """A streaming source backed by a folder of Parquet files."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the folder as a stream. Each query tracks processed files in its checkpoint."""
        reader = self.spark.readStream.schema(self.schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(self.folder)

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the folder as new files."""
        df.write.mode("append").parquet(self.folder)


def read_rate_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream rate messages from a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
    }
    return messages_from_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def messages_from_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to rate messages. IDs encode partition and offset, so they are stable on redelivery."""
    return records_df.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias(
            "message_id"
        ),
        F.convert_timezone(None, F.lit("UTC"), "timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )


def split_into_ranges(df: DataFrame, column: str, num_ranges: int) -> list[DataFrame]:
    """Split ``df`` into ascending, equal-width ranges of a numeric or temporal column, which must have no nulls."""
    bounds_df = df.agg(F.min(column).alias("low"), F.max(column).alias("high"))
    dtype = df.schema[column].dataType
    low, high = (
        F.col(name).cast("double" if isinstance(dtype, NumericType) else dtype)
        for name in ("low", "high")
    )
    split_exprs = (
        (low + (high - low) * (i / num_ranges)).cast(dtype).cast("string")
        for i in range(1, num_ranges)
    )
    split_points = [
        F.lit(point).cast(dtype)
        for point in bounds_df.select(F.array(*split_exprs)).first()[0]
    ]
    return [
        df.filter(_in_range(F.col(column), start, end))
        for start, end in pairwise([None, *split_points, None])
    ]


def split_at_times(
    df: DataFrame, column: str, cutoffs: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` at ascending timestamps. Each is an exclusive upper bound, and a final split holds the rest."""
    bucket = sum(
        (
            (F.col(column) >= F.lit(cutoff).cast("timestamp_ntz")).cast("int")
            for cutoff in cutoffs
        ),
        F.lit(0),
    )
    return [df.filter(bucket == i) for i in range(len(cutoffs) + 1)]


def _in_range(
    value: Column, lower_exclusive: Column | None, upper_inclusive: Column | None
) -> Column:
    is_above_lower = F.lit(True) if lower_exclusive is None else value > lower_exclusive
    return (
        is_above_lower
        if upper_inclusive is None
        else is_above_lower & (value <= upper_inclusive)
    )
