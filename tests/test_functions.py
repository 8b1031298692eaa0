"""Tests for column expressions. The malformed dates and documents are synthetic test data."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyfx.functions import dates, documents, money, text
from tests.support.rows import NAN, day, evaluate_expression


def assert_function_outputs(function, cases: dict, data_type: str = "STRING") -> None:
    assert (
        dict(
            zip(cases, evaluate_expression(function(F.col("value")), cases, data_type))
        )
        == cases
    )


def test_ledger_date_parses_both_formats_and_returns_null_for_invalid_dates():
    valid = {"2024-02-29": date(2024, 2, 29), "09-03-2024": date(2024, 3, 9)}
    invalid = [
        "2023-02-29",
        "31-04-2024",
        "2024-3-9",
        " 2024-03-09",
        "2024-03-09\n",
        "0000-01-01",
        "٠٩-٠٣-٢٠٢٤",
        "",
    ]
    assert_function_outputs(dates.ledger_date, valid | dict.fromkeys([*invalid, None]))


def test_date_label_formats_as_dd_mm_yy():
    assert_function_outputs(
        dates.date_label, {date(2024, 3, 9): "09.03.24", None: None}, "DATE"
    )


@pytest.mark.parametrize("numbers", [[], [2], [3, 2], [1, 3], [1, 2, 4]])
def test_is_in_dates_matches_only_given_dates(numbers):
    cases = {day(number): number in numbers for number in range(6)} | {None: False}
    assert_function_outputs(
        lambda _: dates.is_in_dates("value", map(day, numbers)), cases, "DATE"
    )


def test_nan_is_treated_as_null():
    assert evaluate_expression(
        money.nan_to_null("value"), [NAN, None, -1.5], "DOUBLE"
    ) == [None, None, -1.5]
    assert evaluate_expression(
        money.fill_missing_amount("value"), [NAN, None, -1.5], "DOUBLE"
    ) == [0, 0, -1.5]


def test_whole_number_casts_only_integral_floats():
    assert_function_outputs(
        money.whole_number,
        {405.0: 405, -3.0: -3, 1.5: None, 1e30: None, NAN: None, float("inf"): None},
        "DOUBLE",
    )


def test_to_cents_matches_decimal_half_up_rounding():
    rng = random.Random(0)
    amounts = [1.005, -1.005, 2.675, 0.004999, 1e14 + 0.37]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in range(2, 17)
        for _ in range(40)
    ]
    expected = {
        amount: int(
            Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100
        )
        for amount in amounts
    }
    assert_function_outputs(money.to_cents, expected, "DOUBLE")


def test_valid_document_requires_well_formed_json_with_string_base_and_rates_object():
    valid_json = '{"base": "USD", "rates": {"SGD": 1.3}}'
    valid = [
        valid_json,
        f"\n {valid_json}\n",
        '{"rates": {}, "base": "", "date": 5, "extra": [1]}',
    ]
    invalid = [
        *(
            valid_json[:-1],
            f"{valid_json} x",
            f"{valid_json}{valid_json}",
            f"[{valid_json}]",
            valid_json.replace('"', "'"),
            "",
            "null",
            None,
        ),
        *(
            f'{valid_json},"x":1',
            f"{valid_json},1",
            f"{valid_json}]",
            valid_json + ',"complete":true}',
            valid_json.replace("1.3", "NaN"),
        ),
        *(
            '{"base": 1, "rates": {}}',
            '{"base": null, "rates": {}}',
            '{"base": "USD", "rates": []}',
            '{"base": "USD"}',
        ),
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_function_outputs(
        lambda body: documents.is_valid_document(documents.parse_document(body)), cases
    )


def test_only_positive_finite_numbers_are_usable_rates():
    invalid = [
        "0",
        "-1.2",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1.5f",
        "0x1p3",
        "1,5",
        "true",
        "",
        None,
    ]
    assert_function_outputs(
        documents.is_usable,
        dict.fromkeys(["1", "0.95", "1.2E-5", ".5"], True)
        | dict.fromkeys(invalid, False),
    )


def test_date_in_name_requires_exact_file_name_format():
    invalid_names = [
        "2024-01-05.JSON",
        "2024-01-05.json.tmp",
        "latest.json",
        "2024-02-30.json",
        " 2024-01-05.json",
    ]
    assert_function_outputs(
        documents.date_in_name,
        {"2024-01-05.json": day(5)} | dict.fromkeys(invalid_names),
    )


def test_description_normalization_changes_only_case_and_extra_spaces():
    assert_function_outputs(
        text.description_of,
        {"  CAFÉ   Noir ": "café noir", "A\t B": "a\t b", "  ": "", None: None},
    )


def test_tokens_are_sequences_of_letters_marks_and_digits():
    assert_function_outputs(
        text.words_of,
        {"late-fee_2 café, 退款!": ["late", "fee", "2", "café", "退款"], "?": []},
    )


def test_channel_is_extracted_by_longest_prefix_match():
    def split_description(description):
        channel = text.extract_channel(description)
        return F.array(channel, text.strip_channel_prefix(description, channel))

    cases = {
        "giro salary acme": ["giro salary", "acme"],
        "giro acme": ["giro", "acme"],
        "card": ["card", ""],
        "cardigan shop": ["other", "cardigan shop"],
    }
    assert_function_outputs(split_description, cases)
