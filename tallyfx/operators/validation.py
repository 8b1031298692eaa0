"""Currency validation rules for the ledger, and cleanup of its loosely typed columns.

A row is *accepted* when it has a date and every non-zero amount has a currency. Other dated rows are *rejected*,
and the rest are *undated*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyfx.functions.dates import date_label, ledger_date
from tallyfx.functions.money import fill_missing_amount, nan_to_null, whole_number
from tallyfx.schemas import LEDGER_FIELDS, SIDES

ACCEPTED = "accepted"
REJECTED = "rejected"
UNDATED = "undated"


def lacks_currency(side: str) -> Column:
    """Return whether this side has a non-zero amount and a null currency. The code itself is not validated."""
    return F.col(f"{side}_currency").isNull() & (
        fill_missing_amount(f"{side}_amt") != 0
    )


def is_accepted() -> Column:
    """Return whether a raw ledger row passes validation. Never null."""
    return (
        F.col("txn_date").isNotNull()
        & ~lacks_currency("withdrawal")
        & ~lacks_currency("deposit")
    )


def fill_missing_amounts(ledger: DataFrame) -> DataFrame:
    """Fill missing withdrawal and deposit amounts with 0."""
    return ledger.withColumns(
        {f"{side}_amt": fill_missing_amount(f"{side}_amt") for side in SIDES}
    )


def add_validation_status(ledger: DataFrame) -> DataFrame:
    """Fill missing amounts, and add a missing-currency flag per side and a validation ``status``."""
    status = (
        F.when(F.col("txn_date").isNull(), UNDATED)
        .when(F.col("withdrawal_flag") | F.col("deposit_flag"), REJECTED)
        .otherwise(ACCEPTED)
    )
    flagged = ledger.withColumns(
        {f"{side}_flag": lacks_currency(side) for side in SIDES}
    )
    return fill_missing_amounts(flagged).withColumn("status", status)


def filter_accepted(ledger: DataFrame) -> DataFrame:
    """Return the accepted rows, with missing amounts filled."""
    return fill_missing_amounts(ledger.filter(is_accepted()))


def filter_invalid(ledger: DataFrame) -> DataFrame:
    """Return the rejected and undated rows, with their flags and status."""
    return add_validation_status(ledger.filter(~is_accepted()))


def cast_to_declared_types(postings: DataFrame) -> DataFrame:
    """Cast the cheque number to an integer and the value date to a date. Invalid values become null."""
    return postings.withColumns(
        {
            "chq_no": whole_number(F.col("chq_no")),
            "value_date": ledger_date(F.col("value_date")),
        }
    )


def standardize_dates(ledger: DataFrame) -> DataFrame:
    """Return each row's parsed value date, its source format, the days to settlement and a display label."""
    raw_date = F.col("value_text")
    value_format = (
        F.when(raw_date.isNull(), "missing")
        .when(F.col("value_date").isNull(), "unreadable")
        .when(raw_date.substr(3, 1) == "-", "day_first")
        .otherwise("iso")
    )
    parsed = ledger.withColumnRenamed("value_date", "value_text").withColumn(
        "value_date", ledger_date(raw_date)
    )
    return parsed.select(
        "txn_id",
        "txn_date",
        "value_date",
        value_format.alias("value_format"),
        F.datediff("value_date", "txn_date").alias("settlement_days"),
        date_label("txn_date").alias("date_label"),
    )


def build_missing_value_profile(ledger: DataFrame) -> DataFrame:
    """Count the missing values per ledger field in the raw data, after filling and after validation."""

    def is_missing(name: str) -> Column:
        return (
            nan_to_null(name)
            if isinstance(ledger.schema[name].dataType, DoubleType)
            else F.col(name)
        ).isNull()

    def count_missing(name: str) -> Column:
        missing_after_fill = (
            F.lit(False) if name in ("withdrawal_amt", "deposit_amt") else F.col(name)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(name).alias("missing_raw"),
            F.count_if(missing_after_fill).alias("missing_filled"),
            F.count_if("is_accepted").alias("accepted_count"),
            F.count_if(F.col("is_accepted") & missing_after_fill).alias(
                "missing_accepted"
            ),
        )

    flags = ledger.select(
        is_accepted().alias("is_accepted"),
        *(is_missing(name).alias(name) for name in LEDGER_FIELDS),
    )
    return flags.agg(
        F.array(*map(count_missing, LEDGER_FIELDS)).alias("fields")
    ).select(F.inline("fields"))
