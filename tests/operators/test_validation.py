"""Tests for currency validation rules and the standardization of loosely typed columns."""

from tallyfx.operators import validation
from tests.support.comparison import collect_sorted_rows, collect_sorted_values
from tests.support.rows import NAN, day, deposit, ledger, make_posting, withdrawal

VALIDATION_CASES = [
    (withdrawal(5.0, "USD"), (False, False, "accepted")),
    (withdrawal(5.0, "us$"), (False, False, "accepted")),
    (withdrawal(0.0, None), (False, False, "accepted")),
    (withdrawal(NAN, None), (False, False, "accepted")),
    (withdrawal(-5.0, None), (True, False, "rejected")),
    (deposit(5.0, None, withdrawal_currency="USD"), (False, True, "rejected")),
    (deposit(5.0, None, withdrawal_amt=1.0), (True, True, "rejected")),
    (deposit(5.0, None, on=None), (False, True, "undated")),
]


def test_rejects_nonzero_amount_without_currency():
    validated_df = validation.add_validation_status(
        ledger(*(row for row, _ in VALIDATION_CASES))
    )
    actual = collect_sorted_rows(
        validated_df, "txn_id", "withdrawal_flag", "deposit_flag", "status"
    )
    assert [row[1:] for row in actual] == [expected for _, expected in VALIDATION_CASES]


def test_accepted_and_invalid_filters_are_complementary():
    ledger_df = ledger(*(row for row, _ in VALIDATION_CASES))
    assert collect_sorted_rows(
        validation.filter_accepted(ledger_df), "txn_id", "withdrawal_amt"
    ) == [(1, 5), (2, 5), (3, 0), (4, 0)]
    assert collect_sorted_values(validation.filter_invalid(ledger_df), "txn_id") == [
        5,
        6,
        7,
        8,
    ]


def test_standardizes_value_dates_without_dropping_rows():
    ledger_df = ledger(
        *(
            make_posting(5, value_date=text)
            for text in ("07-01-2024", "2024-01-04", "31-02-2024", None)
        )
    )
    assert collect_sorted_rows(validation.standardize_dates(ledger_df)) == [
        (1, day(5), day(7), "day_first", 2, "05.01.24"),
        (2, day(5), day(4), "iso", -1, "05.01.24"),
        (3, day(5), None, "unreadable", None, "05.01.24"),
        (4, day(5), None, "missing", None, "05.01.24"),
    ]


def test_missing_values_are_counted_at_each_stage():
    ledger_df = ledger(
        withdrawal(NAN, None, details=""),
        withdrawal(5.0, None),
        withdrawal(0.0, balance_amt=NAN),
    )
    profile = {
        name: counts
        for name, *counts in collect_sorted_rows(
            validation.build_missing_value_profile(ledger_df)
        )
    }
    assert profile["withdrawal_amt"] == [3, 1, 0, 2, 0]
    assert profile["details"] == [3, 2, 2, 2, 1]
    assert profile["balance_amt"] == [3, 3, 3, 2, 2]
