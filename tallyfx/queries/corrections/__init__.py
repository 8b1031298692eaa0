"""Queries that update stored tables for revised rates, corrected postings and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfx.operators.change_feed import adjustments_since_close
from tallyfx.operators.rates import get_earliest_landings, build_rate_lookup
from tallyfx.plans.changes import (
    LedgerReplica,
    MonthlyAccountTotals,
    release_corrected_rows,
)
from tallyfx.plans.histories import BalanceHistory, RateHistory
from tallyfx.plans.normalization import normalize
from tallyfx.plans.restatement import Restatement
from tallyfx.plans.retention import RetentionManager
from tallyfx.queries.shared import received_before, materialize_rate_sheets
from tallyfx.schemas import REPORTING_CURRENCY
from tallyfx.sinks.lake import Lake
from tallyfx.sources.feeds import split_into_ranges
from tallyfx.sources.inputs import InputReader

SECOND_LOAD_FROM = date(2025, 1, 1)
RETENTION_CUTOFF = date(2025, 1, 1)


def restate_corrected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert with each date's first rate file, restate dates with revised rates, and return old and new amounts."""
    inputs = InputReader(spark, data_dir)
    restatement = Restatement(Lake.fresh(spark, "restatement"))
    restatement.fill(inputs.ledger(), get_earliest_landings(inputs.landings()))
    restatement.restate(inputs.landings())
    return restatement.trail.read().drop("landing_id")


def merge_ledger_changes(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Merge the change feed into a ledger replica in batches, and return the replica."""
    inputs = InputReader(spark, data_dir)
    replica = LedgerReplica(Lake.fresh(spark, "changes"))
    replica.load(inputs.ledger())
    for batch in split_into_ranges(inputs.changes(), "change_id", batches):
        replica.merge(batch)
    return replica.read()


def reprocess_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the ledger, release corrected rows from quarantine, and return each row's outcome."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.fresh(spark, "rejections")
    rate_sheets = materialize_rate_sheets(spark, data_dir)
    normalize(inputs.ledger(), rate_sheets, lake, REPORTING_CURRENCY)
    return (
        release_corrected_rows(inputs.changes(), rate_sheets, lake)
        .read()
        .drop("rejected_date")
    )


def refresh_gold_from_changes(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Build monthly SGD totals per account, update them incrementally from the change feed, and return them."""
    inputs = InputReader(spark, data_dir)
    totals = MonthlyAccountTotals(
        Lake.fresh(spark, "gold"), materialize_rate_sheets(spark, data_dir)
    )
    totals.load(inputs.ledger())
    for batch in split_into_ranges(inputs.changes(), "change_id", batches):
        totals.merge(batch)
    return totals.table.read()


def prior_period_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute post-close changes in each month's net SGD inflow to late-arriving rows and corrections."""
    inputs = InputReader(spark, data_dir)
    return adjustments_since_close(
        inputs.ledger(), inputs.changes(), build_rate_lookup(inputs.landings())
    )


def rate_version_history(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Load the rate topic in batches into a version history that records which rate was known at each point in time."""
    history = RateHistory(Lake.fresh(spark, "versions"))
    for batch_id, batch in enumerate(
        split_into_ranges(
            InputReader(spark, data_dir).messages(), "message_id", batches
        )
    ):
        history.merge(batch, batch_id)
    return history.table.read()


def account_balance_history(
    spark: SparkSession, data_dir: str, second_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Build and return the closing balance history in two loads, split by arrival time at ``second_from``."""
    ledger = InputReader(spark, data_dir).ledger()
    history = BalanceHistory(Lake.fresh(spark, "balances"))
    history.merge(ledger.filter(received_before(second_from)))
    history.merge(ledger.filter(~received_before(second_from)))
    return history.table.read()


def erase_expired_accounts(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Populate all layers, delete accounts with no postings since the cutoff, and report the deletions per layer."""
    retention = RetentionManager(Lake.fresh(spark, "retention"))
    retention.fill(
        InputReader(spark, data_dir).ledger(), materialize_rate_sheets(spark, data_dir)
    )
    return retention.erase(cutoff)
