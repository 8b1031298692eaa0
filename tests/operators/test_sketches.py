"""Tests that compare sketch and sample estimates with exact results."""

import math
import random
import statistics
from collections import Counter

import pytest

from tallyfx.operators import sketches
from tests.support.comparison import get_physical_plan, collect_sorted_rows
from tests.support.rows import (
    day,
    deposit,
    make_sgd_ledger,
    ledger,
    make_posting,
    withdrawal,
)


def test_active_account_estimates_are_within_tolerance_and_ignore_duplicates():
    rng = random.Random(0)
    rows_per_day = {1: 9000, 2: 3, 20: 5000, 60: 1}
    activity = [
        (txn_day, rng.randrange(20_000))
        for txn_day, row_count in rows_per_day.items()
        for _ in range(row_count)
    ]
    ledger_df = ledger(
        *(make_posting(txn_day, account_id=account) for txn_day, account in activity),
        make_posting(2, account_id=None),
    )
    estimates = collect_sorted_rows(
        sketches.estimate_active_accounts(sketches.summarize_daily_activity(ledger_df))
    )

    assert [row[0] for row in estimates] == [
        day(day_number) for day_number in range(1, 61)
    ]
    for day_number, (_, txn_count, *approx_counts) in enumerate(estimates, 1):
        assert txn_count == sum(txn_day == day_number for txn_day, _ in activity)
        exact_counts = [
            len(
                {
                    account
                    for txn_day, account in activity
                    if 0 <= day_number - txn_day < window_days
                }
            )
            for window_days in (1, 30)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)
    estimates_with_duplicates = collect_sorted_rows(
        sketches.estimate_active_accounts(
            sketches.summarize_daily_activity(ledger_df.union(ledger_df).repartition(3))
        )
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_quantiles_are_within_rank_error_bounds():
    rng = random.Random(0)
    amounts = [rng.choice([5.0, rng.lognormvariate(3, 2)]) for _ in range(20_000)]
    postings_df = make_sgd_ledger(
        *map(withdrawal, amounts),
        withdrawal(-1.0),
        withdrawal(1.0, "XXX"),
        deposit(7.0),
    )
    deposit_row, (_, _, count, *estimates) = collect_sorted_rows(
        sketches.estimate_amount_quantiles(postings_df)
    )
    assert deposit_row == (day(1), "deposit", 1, 7.0, 7.0, 7.0)
    assert count == len(amounts)
    amounts.sort()
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
        assert (
            amounts[math.floor((quantile - 0.002) * count)]
            <= estimate
            <= amounts[math.ceil((quantile + 0.002) * count)]
        )


def test_finds_frequent_descriptions_in_long_tailed_data():
    descriptions = (
        [f"rare {i}" for i in range(961)]
        + ["Fee"] * 10
        + [" FEE "] * 10
        + ["edge"] * 10
        + ["near"] * 9
    )
    ledger_df = ledger(*(make_posting(details=text) for text in [*descriptions, None]))
    assert collect_sorted_rows(
        sketches.find_frequent_descriptions(ledger_df, one_in=100)
    ) == [("edge", 10, 1000), ("fee", 20, 1000)]


def test_stratified_sample_is_uniform_and_independent_of_row_order():
    rows = [
        make_posting(1 + 31 * (txn_id // 200), txn_id=txn_id) for txn_id in range(4000)
    ]
    rows += [deposit(1.0, None, txn_id=5000), make_posting(None, txn_id=5001)]
    sample_df = sketches.draw_stratified_sample(ledger(*rows))
    *accepted_rows, rejected_row = collect_sorted_rows(sample_df)

    assert rejected_row == (5000, day(1), "rejected", 1, 1.0)
    assert set(Counter(row[1] for row in accepted_rows).values()) == {25}
    assert {row[2:] for row in accepted_rows} == {("accepted", 200, 8.0)}
    assert statistics.mean(
        (row[0] % 200 + 0.5) / 200 for row in accepted_rows
    ) == pytest.approx(0.5, abs=0.04)
    assert collect_sorted_rows(
        sketches.draw_stratified_sample(ledger(*rows[::-1]))
    ) == [*accepted_rows, rejected_row]
    assert "WindowGroupLimit" in get_physical_plan(sample_df)
