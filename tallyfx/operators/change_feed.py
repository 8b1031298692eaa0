"""Derive each posting's latest version and its version at month-end close from the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.dates import month_start
from tallyfx.functions.money import fill_missing_amount, total
from tallyfx.functions.rows import last_row
from tallyfx.operators.conversion import to_currency
from tallyfx.operators.skew import OrderedBlocks
from tallyfx.operators.validation import filter_accepted
from tallyfx.schemas import MONEY_FIELDS

DELETE_OP = "D"
CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each posting. This also deduplicates redelivered changes."""
    latest_change = last_row(changes.drop("txn_id").columns, CHANGE_ORDER).alias(
        "newest"
    )
    return changes.groupBy("txn_id").agg(latest_change).select("txn_id", "newest.*")


def adjustments_since_close(
    ledger: DataFrame, changes: DataFrame, rate_sheets: DataFrame, grace_days: int = 5
) -> DataFrame:
    """Compare each month's net SGD inflow as of its close, ``grace_days`` after month end, with its current value.

    The difference is split into late-arriving rows and post-close corrections. Only accepted versions of a posting
    are included, and all are converted at the same rates.
    """
    closed_at = F.date_add(F.last_day("txn_date"), grace_days + 1).cast("timestamp_ntz")
    known_before_close = F.col("known_from") < closed_at
    is_current = F.col("known_until").isNull()
    current_at_close = known_before_close & (
        is_current | (F.col("known_until") >= closed_at)
    )
    is_late_arrival = F.col("is_original") & ~known_before_close

    def net_inflow(weight: Column) -> Column:
        return total(
            weight.cast("int")
            * (
                fill_missing_amount("deposit_sgd")
                - fill_missing_amount("withdrawal_sgd")
            )
        )

    correction_weight = (
        is_current.cast("int")
        - current_at_close.cast("int")
        - is_late_arrival.cast("int")
    )
    return (
        to_currency(
            filter_accepted(_build_posting_history(ledger, changes)), rate_sheets
        )
        .groupBy(month_start())
        .agg(
            F.count_if(current_at_close).alias("rows_at_close"),
            F.count_if(is_current).alias("rows_now"),
            net_inflow(current_at_close).alias("net_at_close_sgd"),
            net_inflow(is_late_arrival).alias("late_rows_sgd"),
            net_inflow(correction_weight).alias("corrections_sgd"),
            net_inflow(is_current).alias("net_now_sgd"),
        )
    )


def _build_posting_history(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each posting, with its ``known_from`` and ``known_until`` timestamps."""
    columns = ("txn_id", "txn_date", *MONEY_FIELDS)
    first_changes = changes.groupBy("txn_id").agg(
        F.min("changed_at").alias("known_until")
    )
    originals = ledger.join(first_changes, "txn_id", "left")
    history = OrderedBlocks(
        changes.select(*columns, "op", *CHANGE_ORDER).distinct(),
        ["txn_id"],
        CHANGE_ORDER,
    )
    revisions = history.following(
        history.rows, "known_until", F.col("changed_at")
    ).filter(F.col("op") != DELETE_OP)
    return originals.selectExpr(
        *columns, "received_at AS known_from", "known_until", "true AS is_original"
    ).union(revisions.selectExpr(*columns, "changed_at", "known_until", "false"))
