"""Tests for data quality checks on postings, file deliveries and loads. The corrupt lines are synthetic."""

import pytest

from tallyfx.operators import controls, deliveries, integrity
from tallyfx.operators.validation import cast_to_declared_types
from tallyfx.schemas import LEDGER_CSV_LINES_SCHEMA
from tallyfx.sources.ledger_csv import HEADER
from tests.support.comparison import collect_sorted_rows
from tests.support.rows import (
    NAN,
    make_timestamp,
    day,
    deposit,
    make_df,
    make_sgd_ledger,
    ledger,
    make_posting,
    make_constant_rate_sheets,
    withdrawal,
)


def test_balance_is_checked_against_previous_row():
    ledger_df = ledger(
        make_posting(balance_amt=100.0),
        deposit(50.0, "USD", balance_amt=202.9),
        deposit(1.0, None, balance_amt=500.0),
        withdrawal(100.0, balance_amt=403.1),
        make_posting(balance_amt=NAN),
        make_posting(balance_amt=0.0),
    )
    assert collect_sorted_rows(
        integrity.find_balance_mismatches(ledger_df, make_constant_rate_sheets())
    ) == [(4, 1, day(1), 3, 403.1, 400.0)]


def test_withdrawal_outlier_detection_requires_minimum_history():
    def make_history(account_id, prior_count):
        return [
            *[withdrawal(10.0, account_id=account_id)] * prior_count,
            withdrawal(6.0, "USD", account_id=account_id),
        ]

    outliers_df = integrity.find_outlier_withdrawals(
        make_sgd_ledger(*make_history(1, 10), *make_history(2, 9))
    )
    assert collect_sorted_rows(outliers_df) == [(11, 1, day(1), 12.0, 10, 10.0, 11.0)]


def test_duplicates_are_numbered_by_arrival_and_missing_amount_differs_from_zero():
    rows = (
        deposit(amount, received_at=make_timestamp(day_num))
        for amount, day_num in [(None, 9), (NAN, 2), (None, 2), (0.0, 1)]
    )
    duplicates_df = integrity.find_duplicate_rows(ledger(*rows))
    assert collect_sorted_rows(
        duplicates_df, "txn_id", "original_txn_id", "copy_no"
    ) == [(1, 2, 2), (3, 2, 1)]


def test_duplicate_row_does_not_count_as_cheque_reuse():
    reused_rows = [withdrawal(1.0, on=day_num, chq_no=5.0) for day_num in (1, 1, None)]
    single_use_rows = [withdrawal(1.0, chq_no=6.0)] * 2 + [
        withdrawal(2.0, chq_no=6.0, account_id=2)
    ]
    assert collect_sorted_rows(
        integrity.find_reused_cheques(ledger(*reused_rows, *single_use_rows))
    ) == [(1, 5, 2, 3, day(1), day(1))]


def test_lag_percentiles_are_exact_and_use_only_late_rows():
    ledger_df = ledger(
        *(
            make_posting(5, received_at=make_timestamp(5 + lag))
            for lag in (-1, 0, 1, 1, 3, 40)
        ),
        make_posting(32)
    )
    assert collect_sorted_rows(integrity.arrival_lags(ledger_df)) == [
        (day(1), 6, 4, 1, 40, 40, 3),
        (day(32), 1, 0, None, None, None, 0),
    ]


def test_duplicate_file_requires_same_lines_in_same_order():
    lines = [HEADER, "1,2,2024-01-05,,,,,,,,", "cut, off", ""]
    files = {"b": lines, "a": lines, "reversed": lines[::-1]}
    rows = [
        (0, name, line_number, text)
        for name, file_lines in files.items()
        for line_number, text in enumerate(file_lines, 1)
    ]
    assert collect_sorted_rows(
        deliveries.audit_files(make_df(LEDGER_CSV_LINES_SCHEMA, rows))
    ) == [
        ("a", True, 4, 2, 1, day(5), day(5), None),
        ("b", True, 4, 2, 1, day(5), day(5), "a"),
        ("reversed", False, 4, 2, 1, day(5), day(5), None),
    ]


def test_load_health_flags_volume_and_rejection_anomalies_but_not_paydays():
    daily_counts = dict.fromkeys(range(1, 36), 10) | {
        3: 50,
        30: 0,
        31: 21,
        32: 4,
        34: 50,
    }
    valid_rows = (
        deposit(1.0, on=day_num)
        for day_num, count in daily_counts.items()
        for _ in range(count)
    )
    health = controls.check_load_health(
        ledger(*valid_rows, *[deposit(1.0, None, on=32)] * 6, make_posting(None))
    )
    verdicts = [
        verdict for _, verdict in collect_sorted_rows(health, "txn_date", "verdict")
    ]
    assert verdicts == [
        *["no_history"] * 28,
        "normal",
        "short",
        "swollen",
        "many_rejections",
        *["normal"] * 3,
    ]


def test_control_totals_detect_missing_duplicated_and_modified_rows():
    rows = [
        deposit(1.0, "usd", day_num, txn_id=txn_id)
        for txn_id, day_num in enumerate([None, 1, 2, 3, 4, 5, 5])
    ]
    normalized_row = {**rows[1], "deposit_currency": "USD", "withdrawal_amt": 0.0}
    modified_row = {**rows[4], "deposit_amt": 1.01}
    processed_df = ledger(
        normalized_row, rows[3], rows[3], modified_row, rows[5], rows[5]
    )
    assert collect_sorted_rows(
        controls.reconcile_control_totals(ledger(*rows), processed_df, ledger(rows[0]))
    ) == [
        (None, 1, 0, 1, "balanced"),
        (day(1), 1, 1, 0, "balanced"),
        (day(2), 1, 0, 0, "rows_missing"),
        (day(3), 1, 2, 0, "rows_extra"),
        (day(4), 1, 1, 0, "rows_differ"),
        (day(5), 2, 2, 0, "rows_differ"),
    ]


def test_control_totals_detect_change_to_any_stored_column():
    original_values = {
        "details": "a",
        "chq_no": 7.0,
        "value_date": "02-01-2024",
        "balance_amt": 1.0,
        "withdrawal_currency": "EUR",
    }
    modified_values = {
        "details": None,
        "chq_no": 8.0,
        "value_date": "2024-01-03",
        "balance_amt": 2.0,
        "withdrawal_currency": "USD",
    }
    modified_values |= {
        "txn_id": 99,
        "account_id": 2,
        "withdrawal_amt": 1.0,
        "deposit_amt": 2.0,
        "received_at": make_timestamp(99),
    }
    rows = [
        deposit(1.0, on=day_num, **original_values)
        for day_num in range(1, len(modified_values) + 2)
    ]
    modified_rows = [
        row | {name: value}
        for row, (name, value) in zip(rows[1:], modified_values.items())
    ]
    totals = controls.reconcile_control_totals(
        ledger(*rows), cast_to_declared_types(ledger(rows[0], *modified_rows)), ledger()
    )
    assert [verdict for *_, verdict in collect_sorted_rows(totals)] == ["balanced"] + [
        "rows_differ"
    ] * len(modified_values)


@pytest.mark.usefixtures("as_if_large")
def test_implied_price_is_median_balance_change_per_unit():
    usd_deposit = deposit(10.0, "usd", balance_amt=20.0)
    usd_withdrawal = withdrawal(1.0, "USD", balance_amt=17.0)
    exchange = withdrawal(
        1.0, "USD", deposit_amt=2.0, deposit_currency="USD", balance_amt=0.0
    )
    ledger_df = ledger(
        make_posting(balance_amt=0.0),
        usd_deposit,
        usd_deposit,
        usd_withdrawal,
        exchange,
        deposit(1.0, "XXX", balance_amt=5.0),
    )
    assert collect_sorted_rows(
        integrity.implied_prices(ledger_df, make_constant_rate_sheets())
    ) == [
        (day(1), "USD", 2, 2.5, 2.0, 1.25),
        (day(1), "XXX", 1, 5.0, None, None),
    ]
