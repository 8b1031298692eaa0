"""Slowly changing dimension (SCD Type 2) tables that handle late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.operators.balances import closings, build_balance_history
from tallyfx.operators.quotes import RATE_VERSIONS_SCHEMA, build_rate_versions
from tallyfx.operators.rates import MESSAGE_ORDER, parse_messages, to_rate_sheets
from tallyfx.operators.skew import broadcast_if_small
from tallyfx.schemas import MESSAGE_SHEET_SCHEMA
from tallyfx.sinks.batch_log import BatchLog, UpsertLog
from tallyfx.sinks.distinct_log import DeduplicationLog
from tallyfx.sinks.folders import ScratchFolder, cached
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_hash, by_month


class RateHistory:
    """Versions of the rates published to the topic for each date and currency, with their validity intervals."""

    def __init__(self, lake: Lake):
        self._messages = DeduplicationLog(
            lake,
            "rate_history/messages",
            MESSAGE_SHEET_SCHEMA,
            "message_id",
            "rate_date",
        )
        self.table = lake.table(
            "rate_history/versions", RATE_VERSIONS_SCHEMA, by_month("rate_date")
        )

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Ingest a batch of messages and rebuild the rate versions for the affected dates.

        Batch IDs must increase, and a failed batch must be retried with the same ID.
        """
        with cached(
            to_rate_sheets(parse_messages(messages), *MESSAGE_ORDER)
        ) as rate_sheets:
            dates = self._messages.admit(rate_sheets, batch_id)
        with ScratchFolder(self.table.spark) as scratch:
            self.table.replace_days(
                build_rate_versions(self._messages.read_days(dates), scratch), dates
            )


class BalanceHistory:
    """Closing balance history per account, as intervals with a ``valid_from`` and an exclusive ``valid_to``.

    Daily closing balances are stored alongside the history, because a late row can split an interval on a date that
    the history no longer records. Intervals are partitioned by the month of ``valid_to``, so scans can prune old ones.
    """

    def __init__(self, lake: Lake):
        self._closings = BatchLog(
            lake,
            "balance_history/closings",
            "account_id BIGINT, txn_date DATE, txn_id BIGINT, balance_amt DOUBLE",
            by_hash("account_id"),
            combine=closings,
        )
        self.table = UpsertLog(
            lake,
            "balance_history/versions",
            "account_id BIGINT, valid_from DATE, valid_to DATE, balance_amt DOUBLE, is_current BOOLEAN",
            by_month("valid_to"),
            ["account_id", "valid_from"],
        )

    def merge(self, ledger: DataFrame) -> None:
        """Ingest ledger rows, rebuild their accounts' intervals and write only the differences. Safe to retry."""
        self.table.recover()
        with ScratchFolder(ledger.sparkSession) as scratch:
            incoming = scratch.save(closings(ledger))
            if not (min_date := incoming.agg(F.min("txn_date")).first()[0]):
                return
            self._closings.add(incoming)
            accounts = broadcast_if_small(incoming.select("account_id").distinct())
            balances = self._closings.read(self._closings.partitions_of(incoming)).join(
                accounts, "account_id", "left_semi"
            )
            may_change = F.col("is_current") | (F.col("valid_to") >= min_date)
            rebuilt = build_balance_history(closings(balances)).filter(may_change)
            existing = (
                self.table.read()
                .filter(may_change)
                .join(accounts, "account_id", "left_semi")
            )
            combined = rebuilt.withColumn("sign", F.lit(1)).unionByName(
                existing.withColumn("sign", F.lit(-1))
            )
            diff = scratch.save(
                combined.groupBy(*existing.columns)
                .agg(F.sum("sign").alias("sign"))
                .filter("sign != 0")
            )
            self.table.put(diff.filter("sign > 0"), instead_of=diff.filter("sign < 0"))
