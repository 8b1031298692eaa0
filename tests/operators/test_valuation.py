"""Tests for valuation at alternative rates, currency positions and FX gains."""

import random
from collections import defaultdict, deque

import pytest

from tallyfx.operators import valuation
from tallyfx.operators.conversion import to_currency
from tallyfx.operators.validation import filter_accepted
from tests.support.comparison import get_physical_plan, collect_sorted_rows
from tests.support.rows import (
    NAN,
    make_timestamp,
    day,
    deposit,
    make_rate_document,
    make_sgd_ledger,
    ledger,
    messages,
    make_posting,
    make_rate_sheets,
    withdrawal,
)


def make_usd_rate_sheets(prices: dict[int, float]):
    return make_rate_sheets(
        {day_number: {"SGD": price} for day_number, price in prices.items()}
    )


def test_last_known_rate_looks_back_at_most_three_days_without_lookahead():
    accepted_df = filter_accepted(
        ledger(*(deposit(10.0, "usd", day_number) for day_number in (1, 2, 5, 6)))
    )
    converted_df = valuation.convert_at_last_known_rate(
        accepted_df, make_usd_rate_sheets({2: 1.5, 7: 9.0})
    )
    expected = [(1, None, None), (2, 0, 15.0), (3, 3, 15.0), (4, None, None)]
    assert (
        collect_sorted_rows(converted_df, "txn_id", "age_days", "amount_sgd")
        == expected
    )


def test_arrival_rate_uses_latest_live_quote_for_currency():
    quotes_df = messages(
        (1, make_timestamp(2, 9), make_rate_document(2, SGD=2, EUR=1)),
        (2, make_timestamp(2, 9), make_rate_document(2, SGD=3, EUR=1)),
        (3, make_timestamp(2, 10), make_rate_document(1, SGD=4, EUR=1)),
        (4, make_timestamp(2, 11), make_rate_document(2, SGD=5)),
    )
    accepted_df = filter_accepted(
        ledger(
            *(
                deposit(1.0, "EUR", received_at=timestamp)
                for timestamp in (
                    make_timestamp(2, 8),
                    make_timestamp(2, 9),
                    make_timestamp(90),
                )
            )
        )
    )
    converted_df = valuation.convert_at_arrival_rate(accepted_df, quotes_df)
    assert collect_sorted_rows(converted_df, "txn_id", "message_id", "amount_sgd") == [
        (1, None, None),
        (2, 2, 3.0),
        (3, 2, 3.0),
    ]


def test_settlement_differences_require_rates_on_both_dates():
    ledger_df = ledger(
        deposit(10.0, "USD", value_date="02-01-2024"),
        withdrawal(4.0, "USD", value_date="2024-01-02"),
        deposit(99.0, "USD", value_date="2024-01-01"),
        deposit(99.0, "USD", value_date="2024-01-03"),
        deposit(99.0, "SGD", value_date="2024-01-02"),
    )
    differences_df = valuation.compute_settlement_differences(
        filter_accepted(ledger_df), make_usd_rate_sheets({1: 2.0, 2: 2.5})
    )
    assert collect_sorted_rows(differences_df) == [(day(1), "USD", 2, 12.0, 15.0, 3.0)]


def test_positions_are_exact_to_the_cent():
    ledger_df = ledger(
        deposit(0.1, "USD"), deposit(0.2, "usd"), withdrawal(0.295, "USD", on=2)
    )
    assert collect_sorted_rows(
        valuation.compute_exposure(
            filter_accepted(ledger_df), make_usd_rate_sheets({1: 2.0})
        )
    ) == [
        ("USD", day(1), 0.3, 0.0, 0.3, 0.6),
        ("USD", day(2), 0.0, 0.3, 0.0, None),
    ]


def test_constant_currency_volumes_use_previous_calendar_month_rates():
    accepted_df = filter_accepted(
        ledger(*(deposit(10.0, "USD", day_number) for day_number in (1, 32, 92)))
    )
    totals_df = valuation.compute_constant_currency_volumes(
        accepted_df, make_usd_rate_sheets({1: 1.0, 2: 2.0, 32: 4.0, 92: 5.0})
    )
    expected = [
        (day(1), 10.0, None, None),
        (day(32), 40.0, 15.0, 10.0),
        (day(92), 50.0, None, None),
    ]
    assert (
        collect_sorted_rows(
            totals_df, "month_start", "actual_sgd", "constant_sgd", "previous_sgd"
        )
        == expected
    )


def test_revaluation_gain_reflects_only_rate_changes():
    accepted_df = filter_accepted(
        ledger(
            deposit(100.0, "USD", 1),
            withdrawal(40.0, "USD", 61),
            deposit(7.0, "USD", 5),
        )
    )
    revalued_df = valuation.compute_revaluation(
        accepted_df,
        make_usd_rate_sheets({-5: 9.0, 1: 2.0, 31: 2.5, 60: 3.0, 61: 3.0, 91: 2.0}),
    )
    assert collect_sorted_rows(
        revalued_df,
        "month_start",
        "net_position",
        "position_sgd",
        "revaluation_gain_sgd",
    ) == [
        (day(1), 107.0, 267.5, 53.5),
        (day(32), 107.0, 321.0, 53.5),
        (day(61), 67.0, 134.0, -67.0),
    ]
    assert collect_sorted_rows(revalued_df, "month_start", "unpriced_legs") == [
        (day(1), 1),
        (day(32), 0),
        (day(61), 0),
    ]


def test_revaluation_keeps_positions_with_stale_or_missing_rates():
    accepted_df = filter_accepted(
        ledger(deposit(5.0, "USD", 1), deposit(3.0, "XXX", 61))
    )
    revalued_df = valuation.compute_revaluation(
        accepted_df, make_usd_rate_sheets({2: 2.0})
    )
    assert collect_sorted_rows(
        revalued_df,
        "currency",
        "month_start",
        "net_position",
        "position_sgd",
        "revaluation_gain_sgd",
    ) == [
        *(("USD", day(first_day), 5.0, 10.0, 0.0) for first_day in (1, 32, 61)),
        ("XXX", day(61), 3.0, None, None),
    ]


def test_value_at_risk_uses_historical_returns_between_consecutive_days():
    accepted_df = filter_accepted(
        ledger(
            deposit(10.0, "USD"),
            withdrawal(10.0, "usd", account_id=2),
            deposit(9.0, "XXX", account_id=3),
        )
    )
    rates_df = make_usd_rate_sheets({1: 4.0, 2: 2.0, 3: 1.5, 4: 3.0, 9: 1.0})
    assert collect_sorted_rows(
        valuation.compute_value_at_risk(accepted_df, rates_df, one_day_in=2)
    ) == [(1, 10, 2.5, 3.75), (2, 10, -2.5, 3.75)]
    assert collect_sorted_rows(
        valuation.compute_value_at_risk(accepted_df, make_usd_rate_sheets({1: 4.0}))
    ) == [(1, 40, None, None), (2, 40, None, None)]


def test_exchange_margin_is_sold_value_minus_bought_value():
    exchanges = (
        withdrawal(100.0, "USD", deposit_amt=bought_amount, deposit_currency="EUR")
        for bought_amount in (47.0, 51.0)
    )
    same_currency_posting = withdrawal(
        5.0, "USD", deposit_amt=4.0, deposit_currency="usd"
    )
    unpriced_posting = withdrawal(5.0, "USD", deposit_amt=4.0, deposit_currency="XXX")
    assert collect_sorted_rows(
        valuation.compute_exchange_margins(
            make_sgd_ledger(*exchanges, same_currency_posting, unpriced_posting)
        )
    ) == [
        (day(1), "USD", "EUR", 2, 0, 1, 400.0, 8.0, 0.02),
        (day(1), "USD", "XXX", 1, 1, 0, 0.0, 0.0, None),
    ]


def compute_expected_fifo_gains(postings) -> dict[tuple, list[float]]:
    lots = defaultdict(deque)
    totals = defaultdict(lambda: [0.0] * 5)
    for row in sorted(postings, key=lambda row: (row.txn_date, row.txn_id)):
        for side in ("deposit", "withdrawal"):
            amount, amount_sgd, key = (
                row[f"{side}_amt"],
                row[f"{side}_sgd"],
                (row.account_id, row[f"{side}_currency"]),
            )
            if amount <= 0 or amount_sgd is None or key[0] is None or key[1] == "SGD":
                continue
            matched, uncovered, _, proceeds, cost = totals[key]
            for _ in range(round(amount * 100)):
                if side == "deposit":
                    lots[key].append(amount_sgd / amount)
                elif lots[key]:
                    matched = matched + 1
                    proceeds = proceeds + amount_sgd / amount
                    cost = cost + lots[key].popleft()
                else:
                    uncovered += 1
            totals[key] = [matched, uncovered, len(lots[key]), proceeds, cost]
    return {key: [cents / 100 for cents in values] for key, values in totals.items()}


@pytest.mark.usefixtures("as_if_large")
def test_fifo_gains_match_per_cent_queue_reference():
    rng = random.Random(0)

    def make_random_posting():
        fields = {"account_id": rng.choice([1, 1, 1, rng.randrange(30), None])}
        for side in ("withdrawal", "deposit"):
            fields[f"{side}_amt"] = rng.choice(
                [None, NAN, -1.0, *(rng.randint(1, 300) / 100 for _ in range(4))]
            )
            fields[f"{side}_currency"] = rng.choice(
                ["USD", "usd", "USD", "EUR", "SGD", "XXX"]
            )
        return make_posting(rng.choice([3, rng.randint(1, 9)]), **fields)

    rates_df = make_rate_sheets(
        {
            day_number: {"SGD": rng.uniform(1, 2), "EUR": rng.uniform(0.5, 1)}
            for day_number in range(1, 9)
        }
    )
    postings_df = to_currency(
        filter_accepted(ledger(*(make_random_posting() for _ in range(800)))), rates_df
    )
    expected = {
        key: pytest.approx(values)
        for key, values in compute_expected_fifo_gains(postings_df.collect()).items()
    }
    gains_df = valuation.compute_fifo_gains(postings_df)
    # The plan should scan only the movements and the per-block totals for hot keys.
    assert get_physical_plan(gains_df).count("FileScan") == 2
    assert {row[:2]: list(row[2:]) for row in collect_sorted_rows(gains_df)} == expected
