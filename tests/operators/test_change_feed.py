"""Tests for tracking posting state over time from the change feed."""

from tallyfx.operators.change_feed import adjustments_since_close, get_latest_changes
from tests.support.comparison import collect_sorted_rows
from tests.support.rows import (
    make_timestamp,
    make_change_record,
    changes,
    day,
    deposit,
    ledger,
    make_constant_rate_sheets,
    withdrawal,
)


def test_selects_latest_change_and_breaks_ties_by_highest_id():
    feed = changes(
        make_change_record(9, "U", 1, 1),
        make_change_record(2, "U", 1, 2),
        make_change_record(3, "D", 1, 2),
        make_change_record(3, "D", 1, 2),
    )
    assert collect_sorted_rows(
        get_latest_changes(feed), "txn_id", "change_id", "op"
    ) == [(1, 3, "D")]


def test_late_arrivals_and_corrections_reconcile_closing_and_current_totals():
    ledger_df = ledger(
        deposit(100.0),
        deposit(20.0),
        withdrawal(3.0, received_at=make_timestamp(37, 0)),
        deposit(5.0, None),
    )
    feed = changes(
        make_change_record(1, "U", 1, 36, deposit(90.0)),
        make_change_record(2, "U", 1, 37, deposit(90.0, on=32)),
        make_change_record(3, "D", 2, 10),
        make_change_record(4, "U", 4, 50, deposit(5.0, "USD")),
    )
    assert collect_sorted_rows(
        adjustments_since_close(ledger_df, feed, make_constant_rate_sheets())
    ) == [
        (day(1), 1, 2, 90.0, -3.0, -80.0, 7.0),
        (day(32), 1, 1, 90.0, 0.0, 0.0, 90.0),
    ]
