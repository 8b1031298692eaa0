"""Ledger integrity checks: balance mismatches, duplicate rows, reused cheques, outliers and late-arriving data."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfx.functions.dates import month_start
from tallyfx.functions.money import (
    fill_missing_amount,
    nan_to_null,
    total,
    whole_number,
)
from tallyfx.operators.conversion import to_currency
from tallyfx.operators.rates import compute_prices
from tallyfx.operators.skew import OrderedBlocks, broadcast_if_small, lookup_join
from tallyfx.operators.validation import fill_missing_amounts
from tallyfx.schemas import LEDGER_FIELDS, REPORTING_CURRENCY
from tallyfx.sinks.folders import materialize

POSTING_ORDER = ["txn_date", "txn_id"]


def find_balance_mismatches(
    ledger: DataFrame, sheets: DataFrame, abs_tol: float = 1.0, rel_tol: float = 0.02
) -> DataFrame:
    """Return postings whose balance differs from the previous balance plus their net SGD amount.

    The bank books at its own rates, so the tolerance is ``abs_tol`` plus ``rel_tol`` times the gross amount. A posting
    that can't be converted isn't checked, but its balance is still used to check the next posting.
    """
    postings = to_currency(
        fill_missing_amounts(ledger.dropna(subset=["account_id", "txn_date"])), sheets
    ).select(
        "txn_id",
        "account_id",
        "txn_date",
        nan_to_null("balance_amt").alias("balance_amt"),
        "withdrawal_sgd",
        "deposit_sgd",
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_txn_id": F.lag("txn_id").over(window),
            "expected_balance": F.lag("balance_amt").over(window)
            + F.col("deposit_sgd")
            - F.col("withdrawal_sgd"),
        }

    tolerance = abs_tol + rel_tol * (F.abs("withdrawal_sgd") + F.abs("deposit_sgd"))
    return (
        OrderedBlocks(postings, ["account_id"], POSTING_ORDER)
        .looking_back(1, build_lag_columns)
        .filter(F.abs(F.col("balance_amt") - F.col("expected_balance")) > tolerance)
        .select(
            "txn_id",
            "account_id",
            "txn_date",
            "previous_txn_id",
            "balance_amt",
            "expected_balance",
        )
    )


def implied_prices(ledger: DataFrame, sheets: DataFrame) -> DataFrame:
    """Infer the bank's daily SGD price for each foreign currency and compare it with the rate files.

    For a posting with a single foreign amount, the implied price is the balance change divided by that amount. The
    daily price is the exact median, computed by rank so that no task holds a whole day. Duplicate rows are excluded.
    """
    deduplicated = ledger.join(
        broadcast_if_small(find_duplicate_rows(ledger).select("txn_id")),
        "txn_id",
        "left_anti",
    )
    withdrawal = fill_missing_amount("withdrawal_amt")
    deposit = fill_missing_amount("deposit_amt")
    currency = F.when(withdrawal == 0, F.col("deposit_currency")).when(
        deposit == 0, F.col("withdrawal_currency")
    )
    postings = deduplicated.dropna(subset=["account_id", "txn_date"]).select(
        "account_id",
        *POSTING_ORDER,
        F.upper(currency).alias("currency"),
        (deposit - withdrawal).alias("amount"),
        nan_to_null("balance_amt").alias("balance"),
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "price": F.try_divide(
                F.col("balance") - F.lag("balance").over(window), "amount"
            )
        }

    group_keys = ["txn_date", "currency"]
    observations = materialize(
        OrderedBlocks(postings, ["account_id"], POSTING_ORDER)
        .looking_back(1, build_lag_columns)
        .filter(F.isnotnull("price") & (F.col("currency") != REPORTING_CURRENCY))
        .select(*group_keys, "price", "txn_id")
    )
    blocks = OrderedBlocks(observations, group_keys, ["price", "txn_id"])
    counts = broadcast_if_small(
        observations.groupBy(*group_keys).agg(F.count("*").alias("observation_count"))
    )
    return (
        blocks.running(blocks.rows, rank=(F.sum, F.lit(1)))
        .join(counts, group_keys)
        .filter(F.abs(2 * F.col("rank") - F.col("observation_count") - 1) <= 1)
        .groupBy(*group_keys, "observation_count")
        .agg(F.avg("price").alias("implied_price"))
        .join(
            compute_prices(sheets).toDF(*group_keys, "file_price"), group_keys, "left"
        )
        .withColumn("price_ratio", F.try_divide("implied_price", "file_price"))
    )


def find_outlier_withdrawals(
    postings: DataFrame,
    lookback_rows: int = 50,
    min_history: int = 10,
    num_stddevs: float = 4.0,
) -> DataFrame:
    """Return withdrawals above the account's trailing mean plus ``num_stddevs`` standard deviations plus 1 SGD."""
    withdrawals = postings.filter(
        F.col("account_id").isNotNull() & (F.col("withdrawal_sgd") > 0)
    ).select("txn_id", "account_id", "txn_date", "withdrawal_sgd")

    def build_trailing_stats(window: WindowSpec) -> dict[str, Column]:
        lookback = window.rowsBetween(-lookback_rows, -1)
        mean = F.avg("withdrawal_sgd").over(lookback)
        stddev = F.stddev_samp("withdrawal_sgd").over(lookback)
        return {
            "history_count": F.count("*").over(lookback).cast("int"),
            "history_mean": mean,
            "limit_sgd": mean + num_stddevs * stddev + 1,
        }

    return (
        OrderedBlocks(withdrawals, ["account_id"], POSTING_ORDER)
        .looking_back(lookback_rows, build_trailing_stats)
        .filter(
            (F.col("history_count") >= min_history)
            & (F.col("withdrawal_sgd") > F.col("limit_sgd"))
        )
    )


def find_duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier arrival on all ten fields, with a copy number and the original's ID."""
    numeric_columns = {
        name: nan_to_null(name)
        for name in ("chq_no", "withdrawal_amt", "deposit_amt", "balance_amt")
    }
    # Count hashes first to avoid shuffling the many unique rows, then compare the fields to rule out collisions.
    hashed = ledger.withColumns(numeric_columns).withColumn(
        "content_hash", F.xxhash64(*LEDGER_FIELDS)
    )
    duplicate_hashes = materialize(
        hashed.groupBy("content_hash").count().filter(F.col("count") > 1).drop("count")
    )
    candidates = materialize(
        lookup_join(hashed, duplicate_hashes, ["content_hash"], ["txn_id"], "left_semi")
    )
    blocks = OrderedBlocks(
        candidates, ["content_hash", *LEDGER_FIELDS], ["received_at", "txn_id"]
    )
    numbered = blocks.running(
        blocks.rows,
        arrival=(F.sum, F.lit(1)),
        original=(F.min, F.struct(*blocks.order)),
    )
    return numbered.filter(F.col("arrival") > 1).select(
        "txn_id",
        "account_id",
        "received_at",
        F.col("original.txn_id").alias("original_txn_id"),
        (F.col("arrival") - 1).cast("int").alias("copy_no"),
    )


def find_reused_cheques(ledger: DataFrame) -> DataFrame:
    """Return cheque numbers that an account presented on different dates or for different amounts."""
    presentations = (
        ledger.dropna(subset=["account_id", "chq_no"])
        .withColumn("chq_no", whole_number(F.col("chq_no")))
        .filter(F.col("chq_no").isNotNull())
        .groupBy(
            "account_id",
            "chq_no",
            "txn_date",
            fill_missing_amount("withdrawal_amt"),
            fill_missing_amount("deposit_amt"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    cheques = presentations.groupBy("account_id", "chq_no").agg(
        F.count("*").alias("presentation_count"),
        F.sum("row_count").alias("row_count"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    return cheques.filter(F.col("presentation_count") > 1)


def arrival_lags(ledger: DataFrame) -> DataFrame:
    """Count late-arriving rows per month and compute exact percentiles of their lag in days from a histogram."""
    lag = F.col("lag")
    histogram = (
        ledger.filter(F.col("txn_date").isNotNull())
        .groupBy(
            "txn_date",
            F.datediff(F.col("received_at").cast("date"), "txn_date").alias("lag"),
        )
        .agg(F.count("*").alias("rows"))
        .select(
            month_start(), "lag", "rows", F.when(lag > 0, F.col("rows")).alias("late")
        )
    )
    month_window = Window.partitionBy("month_start")
    cumulative = histogram.withColumns(
        {
            "late_so_far": F.sum("late").over(month_window.orderBy("lag")),
            "all_late": F.sum("late").over(month_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("late_so_far") >= percent * F.col("all_late"), lag)
        )

    return cumulative.groupBy("month_start").agg(
        F.sum("rows").alias("row_count"),
        total("late").alias("late_count"),
        compute_percentile(50).alias("median_lag"),
        compute_percentile(95).alias("p95_lag"),
        compute_percentile(100).alias("max_lag"),
        F.count("late").alias("reopenings"),
    )
