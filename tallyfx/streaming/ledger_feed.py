"""Ledger feed consumers that convert each micro-batch using static rate sheets or a rate folder snapshot."""

from abc import abstractmethod
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.dates import is_in_dates
from tallyfx.functions.money import total
from tallyfx.operators.accounts import at_last_balance, filter_has_account
from tallyfx.operators.conversion import sgd_totals, to_currency
from tallyfx.operators.reports import PERIOD_TOTALS_SCHEMA, compute_period_totals
from tallyfx.operators.validation import (
    filter_accepted,
    add_validation_status,
    filter_invalid,
)
from tallyfx.plans.normalization import build_processed_rows
from tallyfx.sinks.batch_log import BatchLog
from tallyfx.sinks.folders import cached
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_month, by_year
from tallyfx.sources.rate_folder import sheet_snapshot
from tallyfx.streaming.job import MergingJob


class LedgerJob(MergingJob):
    """Base class for jobs whose ``rates`` are static rate sheets or a rate folder path that is reread every batch."""

    def __init__(self, lake: Lake, rates: DataFrame | str):
        super().__init__(lake)
        self._rates = rates

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        is_folder = isinstance(self._rates, str)
        with (
            sheet_snapshot(self.lake.spark, self._rates)
            if is_folder
            else nullcontext(self._rates)
        ) as sheets_df:
            self.consume(batch_df, sheets_df, batch_id)

    @abstractmethod
    def consume(
        self, ledger_df: DataFrame, sheets_df: DataFrame, batch_id: int
    ) -> None:
        """Merge a batch of raw ledger rows into the job's tables."""


class LedgerNormalizer(LedgerJob):
    """Appends accepted rows to the processed table and invalid rows to quarantine, with exactly-once semantics."""

    name = "normalized_feed"

    def __init__(self, lake: Lake, rates: DataFrame | str):
        super().__init__(lake, rates)
        self.processed = BatchLog(
            self.lake, "processed", lake.processed().schema, lake.processed().layout
        )
        self.quarantine = BatchLog(self.lake, "quarantine", lake.quarantine.schema)

    def consume(
        self, ledger_df: DataFrame, sheets_df: DataFrame, batch_id: int
    ) -> None:
        with cached(ledger_df):
            self.quarantine.add(filter_invalid(ledger_df), batch_id)
            self.processed.add(build_processed_rows(ledger_df, sheets_df), batch_id)

    def result(self) -> DataFrame:
        return self.processed.read()


class DailyTotals(LedgerJob):
    """Maintains daily SGD totals and accepted and rejected row counts, including arbitrarily late data.

    Each date stores the ID of the last batch merged into it, which makes batch retries idempotent.
    """

    name = "daily_totals"

    def __init__(self, lake: Lake, rates: DataFrame | str):
        super().__init__(lake, rates)
        self.table = self.lake.table(
            "gold",
            f"txn_date DATE, {PERIOD_TOTALS_SCHEMA}, batch_id BIGINT",
            by_year("txn_date"),
        )

    def consume(
        self, ledger_df: DataFrame, sheets_df: DataFrame, batch_id: int
    ) -> None:
        totals_df = compute_period_totals(
            to_currency(add_validation_status(ledger_df), sheets_df), "txn_date"
        )
        with cached(totals_df.withColumn("batch_id", F.lit(batch_id))) as incoming_df:

            def merge_totals(stored_df: DataFrame) -> DataFrame:
                df = stored_df.unionByName(
                    incoming_df.join(stored_df, ["txn_date", "batch_id"], "left_anti")
                )
                sum_exprs = (
                    F.sum(name).alias(name)
                    for name in totals_df.drop("txn_date").columns
                )
                return df.groupBy("txn_date").agg(
                    *sum_exprs, F.max("batch_id").alias("batch_id")
                )

            self.table.update(self.table.partitions_of(incoming_df), merge_totals)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class AccountBalances(LedgerJob):
    """Maintains each account's lifetime SGD totals and the balance from its latest posting.

    Each batch writes one partial aggregate per affected account. These are merged on read and during compaction.
    """

    name = "account_balances"

    def __init__(self, lake: Lake, rates: DataFrame | str):
        super().__init__(lake, rates)
        schema = """
            account_id BIGINT, txn_count BIGINT, withdrawals_sgd DOUBLE, deposits_sgd DOUBLE,
            balance_amt DOUBLE, balance_date DATE, balance_txn_id BIGINT
        """
        self.table = BatchLog(self.lake, "accounts", schema, combine=self._merged)

    def consume(
        self, ledger_df: DataFrame, sheets_df: DataFrame, batch_id: int
    ) -> None:
        account_totals_df = (
            to_currency(filter_accepted(filter_has_account(ledger_df)), sheets_df)
            .groupBy("account_id")
            .agg(
                F.count("*").alias("txn_count"),
                *sgd_totals(),
                at_last_balance("balance_amt").alias("balance_amt"),
                at_last_balance("txn_date").alias("balance_date"),
                at_last_balance("txn_id").alias("balance_txn_id"),
            )
        )
        self.table.add(account_totals_df, batch_id)

    def result(self) -> DataFrame:
        return self._merged(self.table.read())

    @staticmethod
    def _merged(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("txn_count", "withdrawals_sgd", "deposits_sgd")
        )
        order_cols = ("balance_date", "balance_txn_id")
        latest_exprs = (
            F.max_by(name, F.struct(*order_cols)).alias(name)
            for name in ("balance_amt", *order_cols)
        )
        return df.groupBy("account_id").agg(*sum_exprs, *latest_exprs)


class WithdrawalBursts(LedgerJob):
    """Alerts on accounts with at least ``min_withdrawals`` withdrawals in a one-hour sliding window.

    Windows are based on arrival time and slide every 15 minutes. A watermark would drop rows from files that are
    read late, and without one the window state would grow unbounded. Instead, each batch appends its counts per
    15-minute bucket, and alerts for the affected days are recomputed from those counts.
    """

    name = "withdrawal_bursts"

    def __init__(self, lake: Lake, rates: DataFrame | str, min_withdrawals: int = 5):
        super().__init__(lake, rates)
        self._min_withdrawals = min_withdrawals
        common_fields = "withdrawal_count BIGINT, total_sgd DOUBLE, day DATE"
        self._quarters = BatchLog(
            self.lake,
            "quarters",
            f"account_id BIGINT, quarter TIMESTAMP_NTZ, {common_fields}",
            by_month("day"),
            ("day",),
        )
        self.alerts = self.lake.table(
            "alerts",
            f"account_id BIGINT, window_start TIMESTAMP_NTZ, {common_fields}",
            by_month("day"),
        )

    def consume(
        self, ledger_df: DataFrame, sheets_df: DataFrame, batch_id: int
    ) -> None:
        withdrawals_df = to_currency(
            filter_accepted(filter_has_account(ledger_df)).filter(
                F.col("withdrawal_amt") > 0
            ),
            sheets_df,
        )
        counts_df = withdrawals_df.groupBy(
            "account_id",
            F.window("received_at", "15 minutes")["start"].alias("quarter"),
        ).agg(
            F.count("*").alias("withdrawal_count"),
            total("withdrawal_sgd").alias("total_sgd"),
        )
        with cached(
            counts_df.withColumn("day", F.col("quarter").cast("date"))
        ) as buckets_df:
            self._quarters.add(buckets_df, batch_id)
            batch_days = {
                row.day for row in buckets_df.select("day").distinct().collect()
            }
        # Windows can span midnight, so recompute the previous day's alerts too.
        affected_days = batch_days | {day - timedelta(1) for day in batch_days}
        alerts_df = (
            self._quarters.read_days(
                affected_days | {day + timedelta(1) for day in batch_days}
            )
            .groupBy(
                "account_id",
                F.window("quarter", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                ),
            )
            .agg(
                F.sum("withdrawal_count").alias("withdrawal_count"),
                F.sum("total_sgd").alias("total_sgd"),
            )
            .withColumn("day", F.col("window_start").cast("date"))
            .filter(
                is_in_dates("day", affected_days)
                & (F.col("withdrawal_count") >= self._min_withdrawals)
            )
        )
        self.alerts.replace_days(alerts_df, affected_days)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")
