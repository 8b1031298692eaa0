"""Erase accounts whose retention period has expired from every storage layer."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfx.operators.accounts import ACCOUNT_MONTH_SCHEMA, monthly_totals
from tallyfx.operators.skew import broadcast_if_small, lookup_join
from tallyfx.operators.validation import filter_accepted, cast_to_declared_types
from tallyfx.plans.normalization import normalize
from tallyfx.plans.search import InvertedIndex
from tallyfx.schemas import REPORTING_CURRENCY
from tallyfx.sinks.folders import ScratchFolder, materialize
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_month
from tallyfx.sinks.table import Table


class RetentionManager:
    """Enforces the retention policy across the lake layers that contain account data.

    No list of erased accounts is persisted. Instead, index entries, totals and undated rows are deleted before the
    dated rows that identify an account as expired, so a retry can find everything an interrupted run left behind.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self.layers = {
            "gold": lake.table(
                "account_totals", ACCOUNT_MONTH_SCHEMA, by_month("month_start")
            ),
            "quarantine": lake.quarantine,
            "settlements": lake.settlements,
            "silver": lake.processed(REPORTING_CURRENCY),
            "silver_in_base": lake.processed(),
            "bronze": lake.bronze,
        }

    def fill(self, ledger: DataFrame, rate_sheets: DataFrame) -> None:
        """Load the ledger into the bronze, quarantine, silver and gold tables."""
        self.layers["bronze"].replace(cast_to_declared_types(filter_accepted(ledger)))
        silver = normalize(ledger, rate_sheets, self._lake, REPORTING_CURRENCY)
        self.layers["gold"].overwrite(monthly_totals(silver.read()))

    def erase(self, cutoff: date) -> DataFrame:
        """Delete all rows of accounts whose latest ``txn_date`` is before the cutoff, rewriting only their partitions.

        Returns ``rows_before``, ``rows_after`` and ``accounts_erased`` per ``layer`` and ``period``. Raises
        ``RuntimeError`` if any of these accounts' rows remain, including in staged copies left by interrupted jobs.
        """
        for table in self.layers.values():
            table.recover()
        postings = (
            table.read().select("account_id", "txn_date")
            for name, table in self.layers.items()
            if name != "gold"
        )
        last_activity = (
            reduce(DataFrame.union, postings)
            .groupBy("account_id")
            .agg(F.max("txn_date").alias("last_day"))
        )
        with ScratchFolder(self._lake.spark) as scratch:
            expired = scratch.save(
                last_activity.dropna().filter(F.col("last_day") < cutoff)
            )
            _erase_from_index(
                InvertedIndex(self._lake).table, broadcast_if_small(expired)
            )
            reports = [
                _erase_from_table(table, expired, scratch).select(
                    F.lit(name).alias("layer"), "*"
                )
                for name, table in self.layers.items()
            ]
            return materialize(reduce(DataFrame.union, reports))


def _erase_from_table(
    table: Table, expired: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    counts_before = scratch.save(_count_rows_by_date_and_account(table, expired))
    accounts = broadcast_if_small(expired)
    affected_partitions = table.partitions_of(
        counts_before.filter(F.isnotnull("erased"))
    )
    table.update(
        affected_partitions, lambda df: df.join(accounts, "account_id", "left_anti")
    )

    counts_after = scratch.save(_count_rows_by_date_and_account(table, expired))
    _verify_erased(table, accounts, counts_after.filter(F.isnotnull("erased")))

    def agg_by_period(counts: DataFrame, *aggregations: Column) -> DataFrame:
        period = F.coalesce(
            F.date_format(table.layout.date_column, "yyyy-MM"), F.lit("undated")
        )
        return counts.groupBy(period.alias("period")).agg(*aggregations)

    return (
        agg_by_period(
            counts_before,
            F.sum("count").alias("rows_before"),
            F.count_distinct("erased").alias("accounts_erased"),
        )
        .join(
            agg_by_period(counts_after, F.sum("count").alias("rows_after")),
            "period",
            "left",
        )
        .select(
            "period",
            "rows_before",
            F.zeroifnull("rows_after").alias("rows_after"),
            "accounts_erased",
        )
    )


def _erase_from_index(index: Table, accounts: DataFrame) -> None:
    def read_expired_entries() -> DataFrame:
        return index.read().join(accounts, "account_id", "left_semi")

    index.recover()
    index.update(
        index.partitions_of(read_expired_entries()),
        lambda df: df.join(accounts, "account_id", "left_anti"),
    )
    _verify_erased(index, accounts, read_expired_entries())


def _verify_erased(table: Table, accounts: DataFrame, remaining: DataFrame) -> None:
    """Raise if ``remaining`` has any rows, or if a staged copy of the table contains any of the accounts."""
    paths = [
        path
        for path, df in table.staged_copies().items()
        if not df.join(accounts, "account_id").isEmpty()
    ]
    paths += (
        f"{table.path}/{partition}" for partition in table.partitions_of(remaining)
    )
    if paths:
        raise RuntimeError(f"rows of expired accounts are left in {', '.join(paths)}")


def _count_rows_by_date_and_account(table: Table, expired: DataFrame) -> DataFrame:
    """Count rows by date and ``erased``, which is the account ID for expired accounts and null for all others."""
    date_col = table.layout.date_column
    joined = lookup_join(
        table.read().select("account_id", date_col),
        expired,
        ["account_id"],
        [date_col],
        "left",
    )
    return joined.groupBy(
        date_col, F.when(F.isnotnull("last_day"), F.col("account_id")).alias("erased")
    ).count()
