"""Tests for rate sheet parsing and rate quality checks. The malformed documents are synthetic."""

import math
import statistics

import pytest

from tallyfx.operators import rate_quality, rates
from tallyfx.operators.validation import filter_accepted
from tests.support.comparison import collect_sorted_rows
from tests.support.rows import (
    RATES,
    make_timestamp,
    day,
    make_rate_document,
    landings,
    ledger,
    messages,
    make_posting,
    make_rate_sheets,
    withdrawal,
)


def test_drops_invalid_rates_and_keeps_valid_ones():
    body = make_rate_document(
        9,
        "SGD",
        EUR="0.7",
        GBP=None,
        INR=0,
        JPY=-1,
        THB="n/a",
        CHF={"a": 1},
        USD=0.74,
        SGD=3,
    )
    actual = collect_sorted_rows(
        rates.explode_rates(rates.build_file_sheets(landings((1, body))))
    )
    assert actual == [
        (day(1), "EUR", "SGD", 0.7),
        (day(1), "SGD", "SGD", 1.0),
        (day(1), "USD", "SGD", 0.74),
    ]


def test_duplicate_currency_code_uses_last_entry():
    body = '{"base": "USD", "rates": {"EUR": 1, "EUR": 2, "GBP": 1, "GBP": 0}}'
    assert rates.build_file_sheets(landings((1, body))).first().rates == {
        "USD": 1.0,
        "EUR": 2.0,
    }


def test_latest_file_fully_replaces_previous_even_if_malformed():
    landings_df = landings(
        (1, make_rate_document(1, EUR=1, GBP=1)),
        (1, make_rate_document(1, EUR=2)),
        (2, make_rate_document(2, EUR=1)),
        (2, "{"),
    )
    assert collect_sorted_rows(
        rates.explode_rates(rates.build_file_sheets(landings_df))
    ) == [(day(1), "EUR", "USD", 2), (day(1), "USD", "USD", 1)]


def test_topic_sheets_use_latest_parseable_message():
    messages_df = messages(
        (9, make_timestamp(1, 8), make_rate_document(1)),
        (1, make_timestamp(1), make_rate_document(1)),
        (2, make_timestamp(1), make_rate_document(1)),
        (3, make_timestamp(2), "{"),
    )
    assert collect_sorted_rows(
        rates.build_topic_sheets(messages_df), "rate_date", "message_id"
    ) == [(day(1), 2)]


def test_unmatched_legs_are_summarized_with_reason():
    codes = ("EUR", "eur ", "XXX")
    ledger_df = ledger(
        *(withdrawal(-2.0, code) for code in codes),
        withdrawal(3.0, "XXX"),
        withdrawal(1.0, "EUR", on=2)
    )
    assert collect_sorted_rows(
        rate_quality.summarize_unmatched_legs(
            filter_accepted(ledger_df), make_rate_sheets({1: RATES})
        )
    ) == [
        (day(1), "XXX", 2, 5.0, "no_rate"),
        (day(1), "eur ", 1, 2.0, "spelling"),
        (day(2), "EUR", 1, 1.0, "no_document"),
    ]


def test_dates_without_rates_are_grouped_into_gaps():
    landings_df = landings(
        (1, make_rate_document(1)),
        (3, make_rate_document(3)),
        (3, ""),
        (4, make_rate_document(4)),
    )
    assert collect_sorted_rows(
        rate_quality.find_dates_without_rates(
            ledger(make_posting(1), make_posting(5), make_posting(None)), landings_df
        )
    ) == [
        (day(2), "no_file", 0, day(2), 2),
        (day(3), "unreadable", 0, day(2), 2),
        (day(5), "no_file", 1, day(5), 1),
    ]


def test_audit_classifies_every_landed_file():
    landings_df = landings(
        (1, make_rate_document(2, SGD=0, EUR="x", INR=83)),
        (1, "<html>"),
        ("latest.json", make_rate_document(1)),
    )
    assert collect_sorted_rows(
        rate_quality.audit_landings(landings_df).drop("file_name")
    ) == [
        (1, "readable", False, "different", 3, "EUR,SGD", "GBP"),
        (2, "unreadable", True, None, None, None, None),
        (3, "ignored", False, None, None, None, None),
    ]


def test_log_returns_span_date_gaps_and_volatility_uses_30_day_window():
    prices = {1: 1.0, 2: 1.01, 31: 1.1, 32: 1.09}
    volatility_df = rate_quality.compute_volatility(
        make_rate_sheets(
            {day_number: {"SGD": price} for day_number, price in prices.items()}
        )
    )
    first_return = math.log(1.01)
    second_return = math.log(1.1 / 1.01)
    third_return = math.log(1.09 / 1.1)
    assert collect_sorted_rows(
        volatility_df, "rate_date", "log_return", "volatility_30d", "is_jump"
    ) == [
        (day(1), None, None, False),
        (day(2), pytest.approx(first_return), None, False),
        (
            day(31),
            pytest.approx(second_return),
            pytest.approx(statistics.stdev([first_return, second_return])),
            True,
        ),
        (
            day(32),
            pytest.approx(third_return),
            pytest.approx(statistics.stdev([second_return, third_return])),
            False,
        ),
    ]


def test_reconciles_prices_across_different_base_currencies():
    file_sheets_df = make_rate_sheets({1: {"SGD": 2.0, "EUR": 0.5, "GBP": 0.4}})
    topic_sheets_df = make_rate_sheets(
        {1: {"USD": 0.501, "EUR": 0.26, "INR": 40.0}}, "SGD"
    )
    verdicts = dict(
        collect_sorted_rows(
            rate_quality.reconcile_prices(file_sheets_df, topic_sheets_df),
            "currency",
            "verdict",
        )
    )
    assert verdicts == {
        "USD": "agrees",
        "EUR": "differs",
        "GBP": "file_only",
        "INR": "topic_only",
    }
