"""Detect recurring monthly payments, such as salary, rent and subscriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.text import description_of
from tallyfx.operators.conversion import extract_legs, uppercase_currency_codes
from tallyfx.operators.skew import OrderedBlocks, salted_join
from tallyfx.sinks.folders import ScratchFolder, materialize

SERIES_KEYS = ["account_id", "side", "currency", "description"]
MIN_DATES = 4
MONTHLY_GAP_DAYS = (26, 35)


def detect_recurring_series(postings: DataFrame) -> DataFrame:
    """Return each account's payment series in which at least two thirds of the gaps between dates are about a month.

    Only a series' distinct dates are collected into an array, so its size is bounded by the date range. Amounts are
    never collected: the exact median is computed from cumulative counts.
    """
    description = description_of(F.col("details"))
    with_description = postings.dropna(subset=["account_id", "details"]).withColumn(
        "description", description
    )
    payments = (
        extract_legs(uppercase_currency_codes(with_description))
        .filter(F.col("amount") > 0)
        .select(*SERIES_KEYS, "txn_date", "amount")
    )
    with ScratchFolder(postings.sparkSession) as scratch:
        series = scratch.save(
            payments.groupBy(*SERIES_KEYS)
            .agg(
                F.sort_array(F.collect_set("txn_date")).alias("dates"),
                F.count("*").alias("payment_count"),
            )
            .filter(_is_monthly(F.col("dates")))
            .select(
                *SERIES_KEYS,
                F.size("dates").alias("date_count"),
                F.array_min("dates").alias("first_date"),
                F.array_max("dates").alias("last_date"),
                "payment_count",
            )
        )
        recurring = salted_join(payments, series, SERIES_KEYS, ["txn_date", "amount"])
        amount_counts = materialize(
            recurring.groupBy(*series.columns, "amount").agg(
                F.count("*").alias("times")
            )
        )
    blocks = OrderedBlocks(amount_counts, SERIES_KEYS, ["amount"])
    cumulative = blocks.running(blocks.rows, through=(F.sum, F.col("times")))
    midpoint = F.col("payment_count") / 2
    # Keep the amount whose cumulative range contains the midpoint, or two amounts if it falls on their boundary.
    median_rows = cumulative.filter(
        (F.col("through") >= midpoint) & (F.col("through") - F.col("times") <= midpoint)
    )
    return median_rows.groupBy(
        *SERIES_KEYS, "date_count", "first_date", "last_date"
    ).agg(F.avg("amount").alias("median_amount"))


def _is_monthly(dates: Column) -> Column:
    gaps = F.transform(
        dates, lambda day, index: F.datediff(day, F.get(dates, index - 1))
    )
    monthly_gaps = F.filter(gaps, lambda gap: gap.between(*MONTHLY_GAP_DAYS))
    return (F.size(dates) >= MIN_DATES) & (
        3 * F.size(monthly_gaps) >= 2 * (F.size(dates) - 1)
    )
