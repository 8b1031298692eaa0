"""Tests for bank-wide aggregate and ranking reports."""

from tallyfx.operators import reports
from tallyfx.operators.conversion import to_base
from tallyfx.operators.validation import filter_accepted
from tests.support.comparison import collect_sorted_rows
from tests.support.rows import (
    day,
    deposit,
    make_sgd_ledger,
    ledger,
    make_posting,
    make_constant_rate_sheets,
    withdrawal,
)


def test_monthly_withdrawals_net_reversals_and_count_unconverted_rows():
    postings_df = make_sgd_ledger(
        withdrawal(5.0, "USD"),
        withdrawal(-1.0, on=31),
        withdrawal(9.0, "XXX"),
        deposit(1.0, on=32),
    )
    assert collect_sorted_rows(reports.compute_monthly_withdrawals(postings_df)) == [
        (day(1), 9.0, 3, 1),
        (day(32), 0.0, 0, 0),
    ]


def test_top_depositors_average_over_active_months_and_break_ties_by_account():
    deposits = (
        deposit(amount, account_id=account)
        for account, amount in {1: 10, 2: 6, 3: 5, None: 99}.items()
    )
    top_depositors_df = reports.find_top_depositors(
        make_sgd_ledger(*deposits, make_posting(100)), count=2
    )
    assert collect_sorted_rows(top_depositors_df) == [(1, 2, 5.0, 2), (2, 1, 6.0, 1)]


def test_daily_ranking_orders_by_converted_withdrawal_with_unconverted_last():
    amounts = [(9.0, "XXX"), (4.0, "SGD"), (3.0, "USD"), (-1.0, "USD"), (1.0, "EUR")]
    accepted_df = filter_accepted(
        ledger(*(withdrawal(*amount) for amount in amounts), withdrawal(99.0, on=2))
    )
    ranked_df = reports.rank_postings_for_day(
        to_base(accepted_df, make_constant_rate_sheets()), day(1)
    )
    assert collect_sorted_rows(ranked_df, "place", "txn_id") == [
        (1, 3),
        (2, 2),
        (3, 5),
        (4, 4),
        (5, 1),
    ]


def test_daily_ranking_is_empty_for_date_without_postings():
    assert reports.rank_postings_for_day(
        to_base(filter_accepted(ledger(make_posting(2))), make_constant_rate_sheets()),
        day(1),
    ).isEmpty()


def test_missing_target_rate_leaves_even_same_currency_legs_unconverted():
    accepted_df = filter_accepted(ledger(withdrawal(4.0, "usd"), deposit(1.0, "GBP")))
    totals_df = reports.compute_totals_in_currencies(
        accepted_df, make_constant_rate_sheets(), ["EUR", "GBP"]
    )
    assert collect_sorted_rows(totals_df) == [
        (day(1), "EUR", 2.0, 0.0, 1),
        (day(1), "GBP", 0.0, 0.0, 2),
    ]


def test_rollup_counts_distinct_accounts_per_subtotal():
    postings_df = make_sgd_ledger(
        deposit(1.0, "USD"),
        withdrawal(3.0, "USD", on=32),
        deposit(1.0, "XXX", account_id=None),
    )
    metrics_by_group = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(reports.build_rollup(postings_df))
    }
    assert metrics_by_group["2024-02", "USD", "withdrawal"] == (1, 0, 6.0, 1)
    assert metrics_by_group["2024", "XXX", "(all)"] == (1, 1, 0.0, 0)
    assert metrics_by_group["(all)", "(all)", "(all)"] == (3, 1, 8.0, 1)
