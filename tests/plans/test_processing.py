"""Tests for full, daily, backfill and incremental loads of the processed table."""

import pytest

from tallyfx.plans import normalization, rate_files
from tallyfx.plans.backfill import backfill
from tallyfx.plans.incremental import IncrementalLoad
from tests.support.comparison import (
    list_data_files,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.conditions import Stopped, run_with_simulated_crashes, stopping_after
from tests.support.rows import (
    RATES,
    make_timestamp,
    day,
    deposit,
    make_rate_document,
    landings,
    ledger,
    make_posting,
    make_rate_sheets,
    make_constant_rate_sheets,
)


def test_normalize_rerun_overwrites_only_input_dates(lake):
    initial_df = ledger(
        deposit(2.0),
        deposit(1.0, None),
        make_posting(None),
        deposit(4.0, on=2),
        deposit(1.0, None, on=2),
    )
    normalization.normalize(initial_df, make_constant_rate_sheets(), lake)
    corrected_df = ledger(deposit(2.0, None), deposit(1.0, "USD"), make_posting(None))
    processed = normalization.normalize(corrected_df, make_constant_rate_sheets(), lake)

    assert collect_sorted_rows(processed.read(), "txn_id", "normalized_deposit") == [
        (2, 1.0),
        (4, 2.0),
    ]
    assert collect_sorted_rows(lake.quarantine.read(), "txn_id", "status") == [
        (1, "rejected"),
        (3, "undated"),
        (5, "rejected"),
    ]


def test_daily_run_writes_only_run_date_and_recovers_from_crashes(lake):
    rate_files.land_latest_files(
        landings((1, make_rate_document(1, SGD=2)), (2, make_rate_document(2, SGD=4))),
        lake,
    )
    ledger_df = ledger(
        deposit(8.0),
        deposit(8.0, on=2),
        deposit(8.0, None, on=2),
        deposit(8.0, on=3),
        deposit(8.0, None),
    )
    processed = normalization.run_day(ledger_df, day(1), lake, lake.rate_folder)
    first_day_files = list_data_files(lake.root)
    run_with_simulated_crashes(
        lambda: normalization.run_day(ledger_df, day(2), lake, lake.rate_folder)
    )

    assert collect_sorted_rows(processed.read(), "txn_id", "normalized_deposit") == [
        (1, 4.0),
        (2, 2.0),
    ]
    assert collect_sorted_values(lake.quarantine.read(), "txn_id") == [3, 5]
    assert first_day_files < list_data_files(lake.root)


def test_daily_rerun_clears_date_with_no_accepted_rows(lake):
    normalization.run_day(ledger(deposit(8.0)), day(1), lake, lake.rate_folder)
    assert collect_sorted_rows(
        lake.processed().read(), "txn_id", "normalized_deposit"
    ) == [(1, None)]
    normalization.run_day(ledger(deposit(8.0, None)), day(1), lake, lake.rate_folder)
    assert lake.processed().read().isEmpty()
    assert lake.bronze.read().isEmpty()


def test_backfill_skips_completed_dates_and_reprocesses_partial_writes(lake):
    ledger_df = ledger(
        deposit(1.0),
        deposit(1.0, None, withdrawal_amt=1.0),
        deposit(1.0, on=3),
        make_posting(None),
    )

    def run_backfill(**options):
        return backfill(
            ledger_df,
            make_rate_sheets({1: RATES, 2: RATES}),
            lake,
            day(1),
            day(3),
            days_per_step=2,
            **options
        )

    assert collect_sorted_values(run_backfill(max_steps=1).read(), "run_date") == [
        day(1),
        day(2),
    ]
    completed_files = list_data_files(lake.processed().path)
    with stopping_after(2), pytest.raises(Stopped):
        run_backfill()
    assert lake.processed().read().count() == 2

    assert collect_sorted_rows(run_backfill().read()) == [
        (day(1), 2, 1, 1, 1, 1, 0, True),
        (day(2), 0, 0, 0, 0, 0, 0, True),
        (day(3), 1, 0, 0, 0, 1, 1, False),
    ]
    assert completed_files < list_data_files(lake.processed().path)


def test_incremental_load_is_exactly_once_across_reruns_and_crashes(lake):
    initial_rows = [deposit(1.0, on=1), deposit(1.0, on=5), deposit(1.0, None, on=5)]
    same_timestamp_row = deposit(1.0, on=5)
    late_row = deposit(1.0, on=1, received_at=make_timestamp(9))
    load = IncrementalLoad(lake)

    def run_load(*rows):
        return load.run(ledger(*rows), make_constant_rate_sheets())

    assert [
        run_load(),
        run_load(*initial_rows),
        run_load(*initial_rows, same_timestamp_row),
    ] == [1, 2, 3]
    files_before = list_data_files(load.processed.path)
    assert (
        run_with_simulated_crashes(
            lambda: run_load(*initial_rows, same_timestamp_row, late_row)
        )
        == 4
    )
    assert run_load(*initial_rows, same_timestamp_row, late_row) == 5

    expected = [(1, day(1), 2), (2, day(5), 2), (4, day(5), 3), (5, day(1), 4)]
    assert (
        collect_sorted_rows(load.processed.read(), "txn_id", "txn_date", "load_run")
        == expected
    )
    assert collect_sorted_rows(load.quarantine.read(), "txn_id", "load_run") == [(3, 2)]
    assert files_before < list_data_files(load.processed.path)


def test_incremental_load_includes_out_of_order_rows(lake):
    load = IncrementalLoad(lake)
    initial_rows = [deposit(1.0, on=3), deposit(1.0, on=9)]
    load.run(ledger(*initial_rows), make_constant_rate_sheets())
    load.run(
        ledger(
            *initial_rows,
            deposit(1.0, on=3, received_at=make_timestamp(3, 1)),
            deposit(1.0, on=1)
        ),
        make_constant_rate_sheets(),
    )
    assert collect_sorted_rows(load.processed.read(), "txn_id", "load_run") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
