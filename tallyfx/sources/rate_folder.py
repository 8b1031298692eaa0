"""Read and write the rate folder, which holds one raw JSON document per date, named ``yyyy-MM-dd.json``."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from urllib.parse import quote

import pyarrow
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.functions.documents import FILE_SUFFIX
from tallyfx.operators.rates import (
    filter_dated_files,
    parse_rate_documents,
    to_rate_sheets,
)
from tallyfx.operators.skew import broadcast_if_small
from tallyfx.sinks.folders import ScratchFolder, exists, qualify_path, glob_paths


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``body`` verbatim to a file named by ``file_name``, overwriting any existing file.

    Spark's writers generate their own file names, so the tasks write these files directly. Each is written to a
    hidden temporary path and then renamed, so readers never see a partial file. File names are percent-encoded to
    prevent path traversal.
    """
    # PyArrow only recognizes s3://, not Hadoop's s3a:// and s3n:// schemes.
    uri = re.sub(
        "^s3[an]:",
        "s3:",
        quote(qualify_path(files_df.sparkSession, folder), safe="/:@"),
    )

    def write_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        for batch in batches:
            for row in batch.to_pylist():
                temp_path = os.path.join(root, f".{uuid.uuid4().hex}")
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(row["body"].encode())
                encoded_name = re.sub(
                    r"^\.|^$", "%2E", quote(row["file_name"], safe=" ")
                )
                filesystem.move(temp_path, os.path.join(root, encoded_name))
            yield batch.select(["file_name"])

    files_df.select("file_name", "body").mapInArrow(
        write_batches, "file_name STRING"
    ).write.format("noop").mode("append").save()


def read_files(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Read ``file_name``, ``body`` and ``rate_date`` for every date-named file, or only the file for ``day``."""
    path = f"{folder}/{day}{FILE_SUFFIX}" if day else folder
    paths = [path] if exists(spark, path) else []
    files_df = spark.read.option("pathGlobFilter", f"*{FILE_SUFFIX}").text(
        paths, wholetext=True
    )
    return filter_dated_files(
        files_df.select("_metadata.file_name", F.col("value").alias("body"))
    )


def read_files_including_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_files``, but include zero-byte files, which Spark's file scan skips."""
    file_names = pyarrow.table(
        {
            "file_name": pyarrow.array(
                glob_paths(spark, folder, f"*{FILE_SUFFIX}"), "string"
            )
        }
    )
    listing_df = filter_dated_files(spark.createDataFrame(file_names))
    return listing_df.join(
        read_files(spark, folder), ["file_name", "rate_date"], "left"
    ).fillna("", ["body"])


def read_sheets(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Read rate sheets from all parseable files in the folder, or only the sheet for ``day``."""
    return to_rate_sheets(parse_rate_documents(read_files(spark, folder, day), "body"))


@contextmanager
def sheet_snapshot(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield a materialized snapshot of the rate sheets for joins, isolated from files that land mid-run."""
    with ScratchFolder(spark) as scratch:
        yield broadcast_if_small(scratch.save(read_sheets(spark, folder)))
