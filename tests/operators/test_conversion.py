"""Tests for currency conversion using the exchange rates on each posting's date."""

import pytest
from pyspark.errors import SparkRuntimeException

from tallyfx.operators.conversion import (
    convert_amounts,
    extract_legs,
    to_base,
    to_currency,
)
from tallyfx.operators.validation import filter_accepted
from tests.support.comparison import collect_sorted_rows, collect_sorted_values
from tests.support.rows import (
    RATES,
    day,
    deposit,
    make_df,
    make_sgd_ledger,
    ledger,
    make_posting,
    make_rate_sheets,
    withdrawal,
)

PAYMENTS_SCHEMA = "id INT, sum DOUBLE, code STRING, paid DATE"


def test_each_side_is_divided_by_its_own_rate():
    exchange = filter_accepted(
        ledger(withdrawal(10.0, "SGD", deposit_amt=-3.0, deposit_currency="EUR"))
    )
    converted = to_base(exchange, make_rate_sheets({1: RATES}))
    columns = (
        "base",
        "withdrawal_rate",
        "deposit_rate",
        "normalized_withdrawal",
        "normalized_deposit",
    )
    assert collect_sorted_rows(converted, *columns) == [("USD", 2.0, 0.5, 5.0, -6.0)]


def test_missing_rate_returns_null_unless_amount_is_zero():
    ledger_df = ledger(
        withdrawal(0.0, "XXX"),
        withdrawal(0.0, "EUR"),
        withdrawal(1.0, "XXX"),
        withdrawal(1.0, "EUR", on=2),
    )
    converted = to_base(filter_accepted(ledger_df), make_rate_sheets({1: RATES}))
    expected = [(1, None, 0.0), (2, 0.5, 0.0), (3, None, None), (4, None, None)]
    assert (
        collect_sorted_rows(
            converted, "txn_id", "withdrawal_rate", "normalized_withdrawal"
        )
        == expected
    )


@pytest.mark.parametrize(
    "uppercase_codes, expected", [(False, [None, None]), (True, [None, 2.0])]
)
def test_currency_codes_are_optionally_uppercased_and_never_trimmed(
    uppercase_codes, expected
):
    accepted_df = filter_accepted(ledger(deposit(1.0, "eur"), deposit(1.0, "EUR ")))
    assert (
        collect_sorted_values(
            to_base(accepted_df, make_rate_sheets({1: RATES}), uppercase_codes),
            "normalized_deposit",
        )
        == expected
    )


@pytest.mark.parametrize(
    "base, rates", [("USD", {"SGD": 1.34}), ("SGD", {"USD": 1 / 1.34})]
)
def test_sgd_amount_is_independent_of_base_currency(base, rates):
    converted = to_currency(
        filter_accepted(ledger(deposit(100.0, "usd"), deposit(7.0, "SGD"))),
        make_rate_sheets({1: rates}, base),
    )
    assert collect_sorted_rows(converted, "deposit_currency", "deposit_sgd") == [
        ("SGD", 7.0),
        ("USD", pytest.approx(134)),
    ]


def test_converts_to_target_currency_only_when_its_rate_exists():
    accepted_df = filter_accepted(
        ledger(deposit(8.0, "SGD"), deposit(8.0, "EUR", on=2))
    )
    converted = to_currency(
        accepted_df, make_rate_sheets({1: RATES, 2: {"SGD": 2.0}}), "eur"
    )
    assert collect_sorted_rows(converted, "txn_id", "deposit_eur") == [
        (1, 2.0),
        (2, None),
    ]


def test_converts_arbitrary_columns_and_reports_failure_reasons():
    rows = [
        (1, 742.0, "usd", day(1)),
        (2, 0.0, "XXX", day(1)),
        (3, 1.0, None, day(1)),
        (4, 1.0, "USD", None),
    ]
    converted = convert_amounts(
        make_df(PAYMENTS_SCHEMA, rows),
        make_rate_sheets({1: {"USD": 0.74}}, "SGD"),
        "sum",
        "code",
        "paid",
    )
    assert collect_sorted_rows(converted, "id", "normalized_amount", "failure") == [
        (1, pytest.approx(1002.70, abs=0.005), None),
        (2, None, "unknown_currency"),
        (3, None, "unknown_currency"),
        (4, None, "unknown_date"),
    ]


def test_strict_conversion_raises_despite_column_pruning():
    def convert(currency):
        payments = make_df(PAYMENTS_SCHEMA, [(1, 1.0, currency, day(1))])
        return convert_amounts(
            payments, make_rate_sheets({1: RATES}), "sum", "code", "paid", strict=True
        )

    assert convert("EUR").count() == 1
    with pytest.raises(
        SparkRuntimeException, match="unknown_currency: no rate for XXX on 2024-01-01"
    ):
        convert("XXX").count()


def test_extracts_one_leg_per_nonzero_side():
    postings = make_sgd_ledger(
        make_posting(), withdrawal(-1.0, "USD", deposit_amt=3.0, deposit_currency="EUR")
    )
    assert collect_sorted_rows(
        extract_legs(postings), "txn_id", "side", "amount_sgd"
    ) == [(2, "deposit", 12.0), (2, "withdrawal", -2.0)]
