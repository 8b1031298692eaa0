"""Bank-wide totals and rankings over converted postings."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.functions.dates import month_start
from tallyfx.functions.money import cross_rate, side_total, total
from tallyfx.operators.conversion import (
    is_unconverted,
    extract_legs,
    join_daily_rates,
    uppercase_currency_codes,
)
from tallyfx.operators.skew import add_global_row_number
from tallyfx.operators.validation import ACCEPTED, REJECTED
from tallyfx.schemas import MAIN_CURRENCIES, SIDES

ALL_LABEL = "(all)"
PERIOD_TOTALS_SCHEMA = """
    accepted_count BIGINT, rejected_count BIGINT, unconverted_count BIGINT, withdrawals_sgd DOUBLE, deposits_sgd DOUBLE
"""
ROLLUP_SCHEMA = """
    period_label STRING, currency STRING, side STRING,
    leg_count BIGINT, unconverted_legs BIGINT, total_sgd DOUBLE, account_count BIGINT
"""


def compute_monthly_withdrawals(postings: DataFrame) -> DataFrame:
    """Compute each month's SGD withdrawal total, withdrawal count and count of withdrawals without a rate."""
    return postings.groupBy(month_start()).agg(
        total("withdrawal_sgd").alias("total_withdrawal_sgd"),
        F.count_if(F.col("withdrawal_amt") != 0).alias("withdrawal_count"),
        F.count_if(F.col("withdrawal_sgd").isNull()).alias("unconverted_count"),
    )


def find_top_depositors(postings: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` accounts by average monthly SGD deposits, over months with at least one posting."""
    sort_order = [F.desc("avg_monthly_deposit_sgd"), F.asc("account_id")]
    monthly_deposits = (
        postings.filter(F.col("account_id").isNotNull())
        .groupBy("account_id", month_start())
        .agg(total("deposit_sgd").alias("deposits_sgd"))
    )
    accounts = monthly_deposits.groupBy("account_id").agg(
        F.avg("deposits_sgd").alias("avg_monthly_deposit_sgd"),
        F.count("*").cast("int").alias("active_months"),
    )
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("place")
    top_accounts = accounts.orderBy(*sort_order).limit(count)
    return top_accounts.select(
        "account_id", rank, "avg_monthly_deposit_sgd", "active_months"
    )


def rank_postings_for_day(postings: DataFrame, day: date) -> DataFrame:
    """Rank a date's postings by descending withdrawal amount in the base currency, adding the rank as ``place``."""
    sort_order = [F.desc_nulls_last("normalized_withdrawal"), F.asc("txn_id")]
    return add_global_row_number(
        postings.filter(F.col("txn_date") == day), sort_order, "place"
    )


def compute_period_totals(validated: DataFrame, period: Column | str) -> DataFrame:
    """Count accepted and rejected rows per period and sum the SGD amounts of the accepted ones."""
    is_accepted = F.col("status") == ACCEPTED
    return (
        validated.filter(F.col("txn_date").isNotNull())
        .groupBy(period)
        .agg(
            F.count_if(is_accepted).alias("accepted_count"),
            F.count_if(F.col("status") == REJECTED).alias("rejected_count"),
            F.count_if(is_accepted & is_unconverted()).alias("unconverted_count"),
            *(
                total(F.when(is_accepted, F.col(f"{side}_sgd"))).alias(f"{side}s_sgd")
                for side in SIDES
            ),
        )
    )


def compute_daily_volumes(postings: DataFrame) -> DataFrame:
    """Aggregate ``amount`` and ``leg_count`` by date, uppercased currency and side.

    All legs in a group share one rate, so reports can convert this small aggregate instead of every posting.
    """
    return (
        extract_legs(uppercase_currency_codes(postings))
        .groupBy("txn_date", "currency", "side")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("leg_count"))
    )


def compute_totals_in_currencies(
    postings: DataFrame, sheets: DataFrame, targets: Sequence[str] = MAIN_CURRENCIES
) -> DataFrame:
    """Sum monthly withdrawals and deposits of accepted postings in each target currency, at daily cross rates."""
    converted_amount = F.col("amount") * cross_rate(
        F.col("currency"), F.col("target_currency")
    )
    return (
        join_daily_rates(compute_daily_volumes(postings), sheets)
        .withColumn("target_currency", F.explode(F.lit(list(targets))))
        .groupBy(month_start(), "target_currency")
        .agg(
            side_total("withdrawal", converted_amount).alias("withdrawals"),
            side_total("deposit", converted_amount).alias("deposits"),
            total(F.when(converted_amount.isNull(), F.col("leg_count"))).alias(
                "unconverted_legs"
            ),
        )
    )


def build_rollup(postings: DataFrame) -> DataFrame:
    """Aggregate SGD volume and distinct accounts by month or year, currency and side, including all subtotals.

    Legs are pre-aggregated per account at the finest grain, so the twelve grouping sets expand only those rows.
    """
    per_account = (
        extract_legs(postings)
        .groupBy(month_start(), "currency", "side", "account_id")
        .agg(
            F.count("*").alias("leg_count"),
            F.count_if(F.col("amount_sgd").isNull()).alias("unconverted_legs"),
            F.sum("amount_sgd").alias("total_sgd"),
        )
        .withColumn("year_start", F.trunc("month_start", "year"))
    )
    levels = product(
        (["month_start"], ["year_start"], []), (["currency"], []), (["side"], [])
    )
    grouping_sets = [[*period, *currency, *side] for period, currency, side in levels]
    aggregated = per_account.groupingSets(
        grouping_sets, "month_start", "year_start", "currency", "side"
    ).agg(
        F.sum("leg_count").alias("leg_count"),
        F.sum("unconverted_legs").alias("unconverted_legs"),
        total("total_sgd").alias("total_sgd"),
        F.count_distinct("account_id").alias("account_count"),
    )
    label = F.coalesce(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("year_start", "yyyy"),
        F.lit(ALL_LABEL),
    )
    return aggregated.fillna(ALL_LABEL, ["currency", "side"]).select(
        label.alias("period_label"),
        "currency",
        "side",
        "leg_count",
        "unconverted_legs",
        "total_sgd",
        "account_count",
    )
