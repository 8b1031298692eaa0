"""Apply the CDC feed to a ledger replica, monthly totals and quarantined rows."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfx.functions.dates import month_start
from tallyfx.operators.accounts import ACCOUNT_MONTH_SCHEMA, monthly_totals
from tallyfx.operators.change_feed import CHANGE_ORDER, DELETE_OP, get_latest_changes
from tallyfx.operators.conversion import to_currency
from tallyfx.operators.skew import broadcast_if_small
from tallyfx.operators.validation import (
    REJECTED,
    filter_accepted,
    fill_missing_amounts,
    is_accepted,
)
from tallyfx.plans.normalization import build_processed_rows
from tallyfx.schemas import LEDGER_CHANGES_SCHEMA, REPORTING_CURRENCY
from tallyfx.sinks.batch_log import UpsertLog
from tallyfx.sinks.folders import ScratchFolder, glob_paths
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_month
from tallyfx.sinks.table import Table


class LedgerReplica:
    """A persisted replica of the raw ledger, updated by merging CDC batches.

    Each row records its last applied change, and deleted postings are kept as tombstones. Stale changes that
    arrive out of order are therefore ignored, which also makes replaying a batch idempotent.
    """

    def __init__(self, lake: Lake, without: Collection[str] = ()):
        schema = StructType(
            [
                field
                for field in StructType.fromDDL(LEDGER_CHANGES_SCHEMA)
                if field.name not in without
            ]
        )
        self.table = UpsertLog(
            lake, "ledger_copy", schema.toDDL(), by_month("txn_date"), ["txn_id"]
        )

    def load(self, ledger: DataFrame) -> None:
        """Overwrite the replica with the raw ledger."""
        self.table.overwrite(
            self.table.read(()).limit(0).unionByName(ledger, allowMissingColumns=True)
        )

    def merge(
        self,
        changes: DataFrame,
        before_write: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Merge a CDC batch, finding existing rows in one column-pruned scan and writing only changed postings.

        ``before_write`` receives the before and after images of the changed postings and the updated contents of their
        monthly partitions. If the merge fails after the callback, the retry calls it again with the same rows.
        """
        self.table.recover()
        with ScratchFolder(changes.sparkSession) as scratch:
            latest_changes = get_latest_changes(changes.select(*self.table.columns))
            matched = self.table.read().join(
                broadcast_if_small(changes.select("txn_id")), "txn_id", "left_semi"
            )
            # An interrupted merge may have left a posting in two monthly partitions.
            existing = matched.groupBy("txn_id").agg(
                F.min(F.struct(*CHANGE_ORDER)).alias("applied"),
                F.collect_list(F.struct("account_id", "txn_date")).alias("images"),
            )
            is_newer = F.col("applied").isNull() | (
                F.struct(*CHANGE_ORDER) > F.col("applied")
            )
            pending = scratch.save(
                latest_changes.join(existing, "txn_id", "left").filter(is_newer)
            )
            if pending.isEmpty():
                return
            updates = pending.select(*self.table.columns)
            superseded = pending.select("txn_id", F.inline("images"))
            if before_write:
                images = superseded.union(updates.select(*superseded.columns))
                unchanged = self.table.read(self.table.partitions_of(images)).join(
                    updates, "txn_id", "left_anti"
                )
                before_write(images, _drop_tombstones(unchanged.unionByName(updates)))
            self.table.put(updates, instead_of=superseded)

    def read(self) -> DataFrame:
        """Return the current postings with their ``last_change_id``, excluding tombstones."""
        postings = _drop_tombstones(self.table.read()).withColumn(
            "last_change_id", F.col("change_id")
        )
        return postings.drop("op", *CHANGE_ORDER)


class MonthlyAccountTotals:
    """A gold table of SGD totals per account and month, maintained incrementally from the CDC feed.

    Affected groups are recomputed rather than adjusted by deltas, so errors can't accumulate and replays are idempotent.
    """

    _GROUP = ["account_id", "month_start"]
    _UNUSED = ("details", "chq_no", "value_date", "balance_amt")

    def __init__(self, lake: Lake, rate_sheets: DataFrame):
        self._sheets = rate_sheets
        self._copy = LedgerReplica(
            Lake(lake.spark, lake.folder("account_months")), without=self._UNUSED
        )
        self.table = UpsertLog(
            lake,
            "account_months/gold",
            ACCOUNT_MONTH_SCHEMA,
            by_month("month_start"),
            self._GROUP,
        )

    def load(self, ledger: DataFrame) -> None:
        """Run a full load of the table from the raw ledger."""
        self._copy.load(ledger)
        self.table.overwrite(self._totals(ledger))

    def merge(self, changes: DataFrame) -> None:
        """Merge a CDC batch and recompute the affected groups."""
        self._copy.merge(changes, self._refresh)

    def _refresh(self, images: DataFrame, postings: DataFrame) -> None:
        group_keys = images.dropna().select("account_id", month_start()).distinct()
        affected = postings.select("*", month_start()).join(
            broadcast_if_small(group_keys), self._GROUP, "left_semi"
        )
        self.table.put(
            self._totals(affected.drop("month_start")), instead_of=group_keys
        )

    def _totals(self, ledger: DataFrame) -> DataFrame:
        return monthly_totals(to_currency(filter_accepted(ledger), self._sheets))


def release_corrected_rows(
    changes: DataFrame, rate_sheets: DataFrame, lake: Lake
) -> Table:
    """Move rejected rows that are valid after their latest correction from quarantine to the processed tables.

    Returns a table with the outcome of every rejected row. Resolved rows are also stored separately, so reprocessing
    a date neither loses released rows nor restores deleted ones. Rows are removed from quarantine last and all other
    writes are upserts, so the next run completes an interrupted one without releasing anything twice.
    """
    schema = """
        txn_id BIGINT, outcome STRING, change_id BIGINT, txn_date DATE, withdrawal_sgd DOUBLE, deposit_sgd DOUBLE,
        rejected_date DATE
    """
    outcomes = lake.table("rejection_outcomes", schema, by_month("rejected_date"))
    quarantine = lake.quarantine
    quarantine.recover()
    rejected = quarantine.read().filter(F.col("status") == REJECTED)
    rejected = rejected.select(
        "txn_id", "received_at", F.col("txn_date").alias("rejected_date")
    )
    outcome = (
        F.when(F.col("change_id").isNull(), "waiting")
        .when(F.col("op") == DELETE_OP, "deleted")
        .when(is_accepted(), "released")
        .otherwise("still_invalid")
    )
    is_released = F.col("outcome") == "released"
    with ScratchFolder(lake.spark) as scratch:
        corrected = rejected.join(
            get_latest_changes(changes), "txn_id", "left"
        ).withColumn("outcome", outcome)
        classified = scratch.save(fill_missing_amounts(corrected))
        released_cols = {
            name: F.when(is_released, F.col(name))
            for name in ("txn_date", "withdrawal_sgd", "deposit_sgd")
        }
        outcomes.upsert(
            to_currency(classified, rate_sheets).withColumns(released_cols), ["txn_id"]
        )
        resolved = classified.filter(F.col("outcome").isin("released", "deleted"))
        released = resolved.filter(is_released).select(*lake.settlements.columns)
        deleted = resolved.filter(~is_released).select("txn_id")
        lake.settlements.upsert_mostly_new(
            released.unionByName(deleted, allowMissingColumns=True), ["txn_id"]
        )
        table_names = glob_paths(lake.spark, lake.root, "processed", "processed_???")
        for target in {
            REPORTING_CURRENCY,
            *(name.partition("_")[2].upper() or None for name in table_names),
        }:
            lake.processed(target).upsert_mostly_new(
                build_processed_rows(released, rate_sheets, target), ["txn_id"]
            )
        quarantine.delete(
            resolved.select("txn_id", F.col("rejected_date").alias("txn_date")),
            ["txn_id"],
        )
    return outcomes


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("op").eqNullSafe(DELETE_OP))
