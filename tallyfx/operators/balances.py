"""Reported account balances over time, including those on rows that fail validation.

Every operator starts from daily closing balances, so a window partition holds at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfx.functions.dates import month_range
from tallyfx.functions.money import total


def closings(ledger: DataFrame) -> DataFrame:
    """Return the last reported balance per account and date. Can also be used to merge a union of its own outputs."""
    return (
        ledger.dropna(subset=["account_id", "txn_date", "balance_amt"])
        .groupBy("account_id", "txn_date")
        .agg(
            F.max("txn_id").alias("txn_id"),
            F.max_by("balance_amt", "txn_id").alias("balance_amt"),
        )
    )


def build_balance_history(daily_closings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's closing balance. ``valid_to`` is exclusive."""
    has_changed = ~F.col("balance_amt").eqNullSafe(
        F.lag("balance_amt").over(_account_date_window())
    )
    return (
        daily_closings.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            "account_id",
            F.col("txn_date").alias("valid_from"),
            F.lead("txn_date").over(_account_date_window()).alias("valid_to"),
            "balance_amt",
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def monthly_averages(ledger: DataFrame) -> DataFrame:
    """Compute each account's mean and minimum closing balance per month, forward-filling inactive days.

    Each balance is weighted by its duration in days, which avoids generating rows for inactive days.
    """
    days = F.col("days")
    balance = F.col("balance_amt")
    overlap_days = (
        F.datediff(
            F.least("last_day", F.last_day("month_start")),
            F.greatest("txn_date", "month_start"),
        )
        + 1
    )
    mean = F.when(F.min(balance) == F.max(balance), F.min(balance)).otherwise(
        F.sum(balance * days) / F.sum(days)
    )
    return (
        _closing_balance_intervals(ledger)
        .withColumn("month_start", F.explode(month_range("txn_date", "last_day")))
        .withColumn("days", overlap_days)
        .groupBy("account_id", "month_start")
        .agg(
            F.sum(days).cast("int").alias("day_count"),
            mean.alias("avg_balance"),
            F.min(balance).alias("min_balance"),
            total(F.when(balance < 0, days)).cast("int").alias("overdrawn_days"),
        )
    )


def overdrafts(ledger: DataFrame) -> DataFrame:
    """Find each period of consecutive days on which an account's closing balance was negative."""
    last_day = F.max("last_day")
    return (
        _closing_balance_intervals(ledger)
        .withColumn(
            "spell", F.count_if(F.col("balance_amt") >= 0).over(_account_date_window())
        )
        .filter(F.col("balance_amt") < 0)
        .groupBy("account_id", "spell")
        .agg(
            F.min("txn_date").alias("start_date"),
            F.max_by("next_date", "txn_date").alias("recovered_on"),
            (F.datediff(last_day, F.min("txn_date")) + 1).alias("day_count"),
            F.min("balance_amt").alias("lowest_balance"),
        )
        .drop("spell")
    )


def _closing_balance_intervals(ledger: DataFrame) -> DataFrame:
    """Return closing balances with the ``last_day`` each is valid.

    This is the day before the account's next closing or, if there is none, the latest closing date of any account.
    """
    max_date = (
        ledger.dropna(subset=["account_id", "balance_amt"])
        .agg(F.max("txn_date"))
        .scalar()
    )
    with_next_date = closings(ledger).withColumn(
        "next_date", F.lead("txn_date").over(_account_date_window())
    )
    return with_next_date.withColumn(
        "last_day", F.coalesce(F.date_sub("next_date", 1), max_date)
    )


def _account_date_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("txn_date")
