"""Standalone validation step that stages rows as CSV so the accepted ones can be loaded into bronze."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.operators.validation import (
    ACCEPTED,
    add_validation_status,
    cast_to_declared_types,
)
from tallyfx.schemas import LEDGER_ENTRIES_SCHEMA, VALIDATION_RESULT_SCHEMA
from tallyfx.sinks.catalog import crawl
from tallyfx.sinks.folders import read_text_file, write_text_file
from tallyfx.sinks.lake import Lake

_STAGING_FOLDER = "validated"
_RUN_DATE_MARKER = f"{_STAGING_FOLDER}/_run_date"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def stage_ledger_by_status(
    ledger: DataFrame, lake: Lake, run_date: date | None = None
) -> None:
    """Validate the ledger, or one date of it, and overwrite the staging folder with CSV partitioned by status.

    Writes ``status=accepted``, ``status=rejected`` and ``status=undated`` in a single scan with no shuffle.
    """
    df = ledger if run_date is None else ledger.filter(F.col("txn_date") == run_date)
    (
        add_validation_status(df)
        .write.mode("overwrite")
        .partitionBy("status")
        .options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        # Fields may contain line breaks and multiline CSV isn't splittable, so cap the records per file.
        .options(partitionOverwriteMode="static", maxRecordsPerFile=1_000_000)
        .csv(lake.folder(_STAGING_FOLDER))
    )
    write_text_file(lake.spark, lake.folder(_RUN_DATE_MARKER), str(run_date or ""))


def read_staged_ledger(lake: Lake) -> DataFrame:
    """Read the most recently staged rows, preserving string values exactly."""
    # A null marker that never occurs in the data keeps empty fields null while a quoted "" stays an empty string.
    reader = lake.spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(f"{LEDGER_ENTRIES_SCHEMA}, {VALIDATION_RESULT_SCHEMA}").csv(
        lake.folder(_STAGING_FOLDER)
    )


def load_bronze(lake: Lake, table_name: str, run_date: date | None = None) -> None:
    """Load accepted staged rows into bronze, overwriting their dates, and register the partitions in the catalog.

    If ``run_date`` is given, only that date is loaded. Raises ``ValueError`` if the last validation didn't cover it,
    because loading it would empty that partition.
    """
    accepted = cast_to_declared_types(
        read_staged_ledger(lake).filter(F.col("status") == ACCEPTED)
    )
    if run_date is None:
        lake.bronze.replace(accepted)
    elif _is_date_staged(lake, run_date):
        lake.bronze.replace_days(
            accepted.filter(F.col("txn_date") == run_date), [run_date]
        )
    else:
        raise ValueError(
            f"the last validation didn't cover {run_date}; validate that date first"
        )
    crawl(lake.bronze, table_name)


def _is_date_staged(lake: Lake, run_date: date) -> bool:
    if validated_date := read_text_file(lake.spark, lake.folder(_RUN_DATE_MARKER)):
        return validated_date == str(run_date)
    return not read_staged_ledger(lake).filter(F.col("txn_date") == run_date).isEmpty()
