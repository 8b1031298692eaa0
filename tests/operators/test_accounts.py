"""Tests for account statements, balances and activity patterns."""

import statistics

import pytest

from tallyfx.operators import accounts, balances, recurring
from tallyfx.operators.validation import filter_accepted
from tallyfx.schemas import LOAN_APPLICATIONS_SCHEMA
from tallyfx.queries.accounts import dormant_account_reactivations
from tests.support.comparison import collect_sorted_rows
from tests.support.rows import (
    NAN,
    make_timestamp,
    day,
    deposit,
    make_df,
    make_sgd_ledger,
    landings,
    ledger,
    make_posting,
    withdrawal,
)


def test_inactive_months_carry_balance_forward():
    postings = make_sgd_ledger(
        deposit(5.0, "USD", 9, balance_amt=10.0, txn_id=-(2**63)),
        deposit(1.0, "XXX", 2, balance_amt=99.0, txn_id=2**63 - 1),
        withdrawal(3.0, on=61, balance_amt=7.0),
        make_posting(62, balance_amt=NAN),
    )
    assert collect_sorted_rows(accounts.monthly_statements(postings)) == [
        (1, day(1), 2, 1, 10.0, 0.0, None, 10.0),
        (1, day(32), 0, 0, 0.0, 0.0, 10.0, 10.0),
        (1, day(61), 2, 0, 0.0, 3.0, 10.0, 7.0),
    ]


def test_financial_health_counts_inactive_months_as_zero():
    postings = make_sgd_ledger(
        deposit(90.0),
        withdrawal(45.0, on=61, balance_amt=-4.0),
        withdrawal(1.0, on=70, account_id=2),
    )
    variation = pytest.approx(statistics.pstdev([90, 0, 0]) / 30, abs=5e-5)
    assert collect_sorted_rows(accounts.financial_health(postings)) == [
        (1, 3, 30.0, 15.0, 0.5, variation, 1, -4.0, 9),
        (2, 1, 0.0, 1.0, None, None, 1, None, 0),
    ]


def test_rolling_flows_use_calendar_day_windows():
    flows = accounts.rolling_flows(
        make_sgd_ledger(*(deposit(1.0, on=day_num) for day_num in (1, 30, 31, 91)))
    )
    expected = [(day(1), 1, 1), (day(30), 2, 2), (day(31), 2, 3), (day(91), 1, 3)]
    assert (
        collect_sorted_rows(flows, "txn_date", "deposits_30d", "deposits_90d")
        == expected
    )


def test_enquiry_does_not_reactivate_dormant_account():
    postings = make_sgd_ledger(
        deposit(1.0),
        make_posting(50),
        *(withdrawal(5.0, on=day_num) for day_num in (92, 98, 99, 189)),
    )
    assert collect_sorted_rows(accounts.reactivations(postings)) == [
        (1, day(92), 90, 2, 0, 10.0, 0.0)
    ]


def test_rejected_posting_ends_inactive_period(spark, tmp_path):
    ledger_df = ledger(
        deposit(1.0),
        deposit(1.0, None, on=50),
        deposit(1.0, on=100),
        deposit(1.0, None, on=200),
    )
    ledger_df.write.parquet(f"{tmp_path}/ledger_entries.parquet")
    landings().write.parquet(f"{tmp_path}/rate_files.parquet")
    assert collect_sorted_rows(dormant_account_reactivations(spark, str(tmp_path))) == [
        (1, day(200), 99, 1, 1, 0.0, 0.0)
    ]


def test_currency_mix_uses_absolute_amounts_and_breaks_ties_by_code():
    mix = accounts.currency_mix(
        make_sgd_ledger(
            withdrawal(-3.0, "USD"), deposit(0.5, "eur"), deposit(9.0, "XXX")
        )
    )
    assert collect_sorted_rows(mix) == [
        (1, 8.0, 0.0, 0.75, 0.0, 0.25, 0.0, 0.0, 2, "EUR")
    ]


def test_trip_requires_three_foreign_withdrawals_without_long_gap():
    foreign_withdrawals = (
        withdrawal(1.0, "EUR", day_num) for day_num in (1, 6, 11, 17, 18)
    )
    trips = accounts.foreign_trips(
        make_sgd_ledger(*foreign_withdrawals, *[withdrawal(1.0, on=7)] * 6)
    )
    assert collect_sorted_rows(trips) == [(1, "EUR", day(1), day(11), "SGD", 3, 12.0)]


def test_applicant_histories_are_point_in_time_correct():
    postings = make_sgd_ledger(
        deposit(1000.0, on=19),
        deposit(1.0, "USD", on=20, balance_amt=-5.0),
        deposit(10.0, on=199, balance_amt=None),
        deposit(1000.0, on=150, balance_amt=1.0, received_at=make_timestamp(200, 0)),
        deposit(1000.0, on=200, balance_amt=1.0, received_at=make_timestamp(1)),
    )
    applications = make_df(
        LOAN_APPLICATIONS_SCHEMA,
        [(1, 1, day(200), 1.0, 0), (2, None, day(200), 1.0, 0)],
    )
    histories = accounts.applicant_histories(applications, postings)
    columns = (
        "application_id",
        "txn_count",
        "deposits_sgd",
        "foreign_count",
        "overdrawn_count",
        "last_balance",
    )
    assert collect_sorted_rows(histories, *columns) == [
        (1, 2, 12.0, 1, 1, -5.0),
        (2, 0, 0.0, 0, 0, None),
    ]


def make_ledger_with_stated_balances():
    closing_balances = {28: 10.0, 30: -2.0, 32: -6.0, 33: 0.0, 34: -1.0}
    closing_postings = (
        make_posting(day_num, balance_amt=balance)
        for day_num, balance in closing_balances.items()
    )
    return ledger(
        make_posting(28, balance_amt=-99.0),
        *closing_postings,
        make_posting(35, account_id=2, balance_amt=1.0),
    )


def test_average_balance_weights_days_equally():
    assert collect_sorted_rows(
        balances.monthly_averages(make_ledger_with_stated_balances())
    ) == [
        (1, day(1), 4, 4.0, -2.0, 2),
        (1, day(32), 4, -2.0, -6.0, 3),
        (2, day(32), 1, 1.0, 1.0, 0),
    ]


def test_zero_balance_ends_overdraft():
    expected = [(1, day(30), day(33), 3, -6.0), (1, day(34), None, 2, -1.0)]
    assert (
        collect_sorted_rows(balances.overdrafts(make_ledger_with_stated_balances()))
        == expected
    )


def test_series_is_recurring_when_two_thirds_of_intervals_are_roughly_monthly():
    rent = (
        withdrawal(amount, on=day_num, details=" GIRO  Rent")
        for day_num, amount in {1: 1, 27: 2, 62: 4, 200: 9}.items()
    )
    irregular = (
        withdrawal(1.0, on=day_num, details="gym") for day_num in (1, 26, 62, 92)
    )
    series = recurring.detect_recurring_series(
        filter_accepted(ledger(*rent, *irregular))
    )
    assert collect_sorted_rows(series) == [
        (1, "withdrawal", "SGD", "giro rent", 4, day(1), day(200), 3.0)
    ]
