"""Load controls: check that each day's delivery looks complete and reconcile it with the stored rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyfx.functions.dates import ledger_date
from tallyfx.functions.money import (
    fill_missing_amount,
    nan_to_null,
    total,
    whole_number,
)
from tallyfx.operators.calendar import date_spine_from_column
from tallyfx.operators.validation import is_accepted
from tallyfx.schemas import SIDES

BALANCED = "balanced"

_MIN_WEEKS = 4
_MONTHS = 3


def check_load_health(
    ledger: DataFrame, weeks: int = 8, volume_factor: int = 2, max_stddevs: float = 4.0
) -> DataFrame:
    """Assign each calendar day a ``verdict`` by comparing it with the same weekday in the previous ``weeks`` weeks.

    A day is ``short`` or ``swollen`` when its row count is ``volume_factor`` times below or above the weekday median,
    e.g. after a truncated or duplicate delivery. To avoid flagging paydays, a ``swollen`` day must also exceed the
    median for the same day of recent months by that factor. A day has ``many_rejections`` when its rejected count is
    more than ``max_stddevs`` Poisson standard deviations above the count expected from the weekday's rejection rate.
    """
    daily = ledger.groupBy("txn_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_accepted()).alias("rejected_count"),
    )
    all_days = (
        date_spine_from_column(daily, "txn_date")
        .join(daily, "txn_date", "left")
        .fillna(0)
    )
    weekday_window = (
        Window.partitionBy(F.weekday("txn_date"))
        .orderBy("txn_date")
        .rowsBetween(-weeks, -1)
    )
    day_of_month_window = (
        Window.partitionBy(F.day("txn_date"))
        .orderBy("txn_date")
        .rowsBetween(-_MONTHS, -1)
    )
    has_history = F.count("*").over(weekday_window) >= _MIN_WEEKS
    row_count = F.col("row_count")
    weekday_median = F.col("weekday_rows")
    expected = F.col("expected_rejections")
    rejection_rate = F.try_divide(
        F.sum("rejected_count").over(weekday_window),
        F.sum(row_count).over(weekday_window),
    )
    verdict = (
        F.when(weekday_median.isNull(), "no_history")
        .when(row_count * volume_factor < weekday_median, "short")
        .when(
            row_count > F.greatest(weekday_median, "day_of_month_rows") * volume_factor,
            "swollen",
        )
        .when(
            F.col("rejected_count") > expected + max_stddevs * F.sqrt(expected + 1),
            "many_rejections",
        )
        .otherwise("normal")
    )
    baselines = {
        "weekday_rows": F.when(
            has_history, F.percentile(row_count, 0.5).over(weekday_window)
        ),
        "day_of_month_rows": F.percentile(row_count, 0.5).over(day_of_month_window),
        "expected_rejections": F.when(has_history, row_count * rejection_rate),
    }
    return all_days.withColumns(baselines).withColumn("verdict", verdict)


def reconcile_control_totals(
    ledger: DataFrame, processed: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Check for each date that the processed and quarantined rows together match the ledger exactly.

    Compares row counts and checksums (sums of row hashes). The checksums detect a changed field, or a missing row
    masked by a duplicate, without a row-level join or shuffle.
    """

    def compute_totals(df: DataFrame, count_col: str, sign: int) -> DataFrame:
        checksum = F.sum(F.shiftright(_posting_hash(df), 8).cast("decimal(18, 0)"))
        return df.groupBy("txn_date").agg(
            F.count("*").alias(count_col), (sign * checksum).alias("checksum")
        )

    control_totals = (
        compute_totals(ledger, "ledger_rows", 1)
        .unionByName(
            compute_totals(processed, "processed_rows", -1), allowMissingColumns=True
        )
        .unionByName(
            compute_totals(quarantined, "quarantined_rows", -1),
            allowMissingColumns=True,
        )
    )
    counts = {
        name: total(name)
        for name in ("ledger_rows", "processed_rows", "quarantined_rows")
    }
    count_diff = (
        counts["processed_rows"] + counts["quarantined_rows"] - counts["ledger_rows"]
    )
    verdict = (
        F.when(count_diff < 0, "rows_missing")
        .when(count_diff > 0, "rows_extra")
        .when(F.sum("checksum") != 0, "rows_differ")
        .otherwise(BALANCED)
    )
    agg_exprs = (
        expr.alias(name) for name, expr in {**counts, "verdict": verdict}.items()
    )
    return control_totals.groupBy("txn_date").agg(*agg_exprs)


def _posting_hash(df: DataFrame) -> Column:
    """Hash every ledger column, allowing for processing to fill amounts, upper-case codes and cast accepted rows."""

    def hash_row(cheque: Column, value_date: Column) -> Column:
        amounts = [fill_missing_amount(f"{side}_amt") for side in SIDES]
        codes = [F.upper(f"{side}_currency") for side in SIDES]
        raw_cols = map(F.col, ("txn_id", "account_id", "details", "received_at"))
        # Hash each column separately, because a multi-column hash skips nulls.
        return F.xxhash64(
            *map(
                F.xxhash64,
                (
                    *raw_cols,
                    cheque,
                    value_date,
                    *amounts,
                    *codes,
                    nan_to_null("balance_amt"),
                ),
            )
        )

    cheque = F.col("chq_no")
    value_date = F.col("value_date")
    if isinstance(df.schema["value_date"].dataType, DateType):
        return hash_row(cheque, value_date)
    typed_hash = hash_row(whole_number(cheque), ledger_date(value_date))
    return F.when(is_accepted(), typed_hash).otherwise(
        hash_row(nan_to_null(cheque), value_date)
    )
