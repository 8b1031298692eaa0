"""Read, parse and write ledger CSV files with one record per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.functions.dates import iso_date, ledger_date
from tallyfx.functions.rows import evaluate_once
from tallyfx.schemas import POSTING_COLUMNS, TYPED_POSTING_SCHEMA

# The header that the source system writes; its unnamed first column is the row number.
HEADER = (
    ",Account_ID,Date,Transaction_details,Chq_no,Value_date,"
    "Withdrawal_amt,Withdrawal_currency,Deposit_amt,Deposit_currency,Balance_amt"
)
HEADER_PREFIX = ",Account_ID,"

# Strings that represent null in the source files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

PARSED_LINES_SCHEMA = f"{TYPED_POSTING_SCHEMA}, corrupt_line STRING"

_SCAN_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def _replace_null_tokens(text: Column) -> Column:
    return F.when(~F.array_contains(F.lit(list(NULL_TOKENS)), text), text)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))


def _parse_cheque_number(text: Column) -> Column:
    return _parse_integer(F.regexp_replace(text, r"\.0\z", ""))


def _parse_amount(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(
        text.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z")
        & (F.abs(number) < float("inf")),
        number,
    )


# A line is corrupt if any of these fields has a non-null value that fails to parse.
_STRICT_PARSERS = {
    "txn_id": _parse_integer,
    "account_id": _parse_integer,
    "txn_date": iso_date,
    "chq_no": _parse_cheque_number,
    "withdrawal_amt": _parse_amount,
    "deposit_amt": _parse_amount,
    "balance_amt": _parse_amount,
}
_PARSERS = {**_STRICT_PARSERS, "value_date": ledger_date}


def is_record(line: Column) -> Column:
    """Check that a line is neither empty nor a header. Headers may repeat anywhere in a file."""
    return (line != "") & ~line.startswith(HEADER_PREFIX)


def parse_lines(lines_df: DataFrame, text: str) -> DataFrame:
    """Parse the CSV column named by ``text``, adding the eleven typed posting columns and ``corrupt_line``.

    A line with the wrong field count, or with an unparseable ID, date or amount, is corrupt: its fields are null
    and ``corrupt_line`` holds the raw text. An unparseable value date becomes null without marking the line corrupt.
    """
    fields = F.from_csv(
        text,
        ", ".join(f"{name} STRING" for name in (*POSTING_COLUMNS, "misshapen")),
        {"escape": '"', "columnNameOfCorruptRecord": "misshapen"},
    )
    raw_cols = {name: F.col(f"_given_{name}") for name in POSTING_COLUMNS}
    is_corrupt = F.col("_fields.misshapen").isNotNull()
    for name in _STRICT_PARSERS:
        is_corrupt |= raw_cols[name].isNotNull() & F.col(name).isNull()
    return (
        lines_df.withColumn("_fields", evaluate_once(fields))
        .withColumns(
            {
                f"_given_{name}": _replace_null_tokens(F.col("_fields")[name])
                for name in POSTING_COLUMNS
            }
        )
        .withColumns(
            {
                name: _PARSERS[name](value) if name in _PARSERS else value
                for name, value in raw_cols.items()
            }
        )
        .withColumn("corrupt_line", F.when(is_corrupt, F.col(text)))
        .withColumns(
            {
                name: F.when(F.col("corrupt_line").isNull(), F.col(name))
                for name in POSTING_COLUMNS
            }
        )
        .select(*lines_df.columns, *POSTING_COLUMNS, "corrupt_line")
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse the data lines of a text scan into typed records, flagging corrupt ones. Handles CRLF line endings."""
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)
    ).otherwise(line)
    return parse_lines(
        lines_df.withColumn("value", stripped_line).filter(is_record(line)), "value"
    ).drop("value")


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder of ledger CSV files. Large files are split across tasks."""
    return parse_records(spark.read.text(folder, **_SCAN_OPTIONS))


def stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream records from a folder of ledger CSV files, each with its ``file_path`` and raw ``line``.

    ``received_at`` is the micro-batch timestamp in UTC. A copied file may keep an old modification time, so that
    time is not used to timestamp rows or exclude files.
    """
    lines_df = spark.readStream.option("maxFileAge", "36500d").text(
        folder, **_SCAN_OPTIONS
    )
    lines_df = lines_df.select(
        "value", "_metadata.file_path", F.col("value").alias("line")
    )
    return parse_records(lines_df).withColumn(
        "received_at", F.convert_timezone(None, F.lit("UTC"), F.current_timestamp())
    )


def write_delivery_lines(lines_df: DataFrame, folder: str) -> None:
    """Append raw lines to a CSV folder. Records are independent of their source file, so no shuffle is needed."""
    lines_df.select("line_text").write.mode("append").text(folder)


def write_delivery_files(lines_df: DataFrame, folder: str) -> None:
    """Append raw lines to a CSV folder, partitioned by ``file_name``."""
    sorted_df = lines_df.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    sorted_df.select("file_name", "line_text").write.mode("append").partitionBy(
        "file_name"
    ).text(folder)
