"""Tests for validation, bronze loads, rate files and medallion layers. Edge-case strings and malformed files are synthetic."""

from pathlib import Path

import pytest

from tallyfx.plans import hand_over, rate_files
from tallyfx.plans.medallion import MedallionPipeline
from tallyfx.sinks.catalog import list_registered_partitions
from tallyfx.sources.ledger_csv import HEADER
from tests.support.comparison import (
    list_data_files,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.conditions import run_with_simulated_crashes
from tests.support.rows import (
    day,
    deposit,
    make_rate_document,
    landings,
    ledger,
    make_posting,
)


def test_strings_round_trip_through_csv_staging(lake):
    texts = [
        " a, b ",
        '"',
        'say ""hi""',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
    ]
    texts += ["#1", "退款 🙂", "﻿mark", "null", "", None]
    hand_over.stage_ledger_by_status(
        ledger(*(make_posting(details=text, deposit_currency=text) for text in texts)),
        lake,
    )
    expected = [(txn_id, text, text) for txn_id, text in enumerate(texts, 1)]
    assert (
        collect_sorted_rows(
            hand_over.read_staged_ledger(lake), "txn_id", "details", "deposit_currency"
        )
        == expected
    )


def test_rerunning_validation_overwrites_staged_ledger(lake):
    ledger_df = ledger(
        deposit(1.0), deposit(1.0, None), make_posting(None), deposit(1.0, on=2)
    )
    hand_over.stage_ledger_by_status(ledger_df, lake)
    assert collect_sorted_values(hand_over.read_staged_ledger(lake), "status") == [
        "accepted",
        "accepted",
        "rejected",
        "undated",
    ]
    hand_over.stage_ledger_by_status(ledger_df, lake, day(2))
    assert collect_sorted_rows(
        hand_over.read_staged_ledger(lake), "txn_id", "status"
    ) == [(4, "accepted")]


def test_bronze_partition_reload_is_idempotent_and_preserves_other_partitions(
    spark, lake
):
    hand_over.stage_ledger_by_status(
        ledger(
            make_posting(1, chq_no=7.0, value_date="02-01-2024"),
            make_posting(2, chq_no=0.5),
        ),
        lake,
    )
    hand_over.load_bronze(lake, "reloaded_bronze")
    first_day_files = list_data_files(f"{lake.bronze.path}/year=2024/month=1/day=1")
    hand_over.load_bronze(lake, "reloaded_bronze", day(2))

    assert collect_sorted_rows(
        spark.table("reloaded_bronze"), "day", "chq_no", "value_date"
    ) == [(1, 7, day(2)), (2, None, None)]
    assert len(list_registered_partitions(spark, "reloaded_bronze")) == 2
    assert first_day_files and first_day_files < list_data_files(lake.bronze.path)


def test_loading_date_missing_from_staging_raises_and_preserves_bronze_partition(lake):
    ledger_df = ledger(make_posting(1), make_posting(2))
    for run_date in (day(1), day(2)):
        hand_over.stage_ledger_by_status(ledger_df, lake, run_date)
        hand_over.load_bronze(lake, "guarded_bronze", run_date)
    with pytest.raises(ValueError, match="didn't cover 2024-01-01"):
        hand_over.load_bronze(lake, "guarded_bronze", day(1))
    hand_over.stage_ledger_by_status(ledger(make_posting(2)), lake)
    with pytest.raises(ValueError, match="didn't cover 2024-01-01"):
        hand_over.load_bronze(lake, "guarded_bronze", day(1))
    assert collect_sorted_values(lake.bronze.read(), "txn_id") == [1, 2]


def test_landing_reports_missing_dates_and_ignores_stale_responses(lake):
    responses_df = landings(
        (2, "older"),
        (2, "newer"),
        (4, ""),
        (9, "out of range"),
        ("latest.json", "undated"),
    )
    assert rate_files.land_latest_files(responses_df, lake, day(1), day(4)) == [
        day(1),
        day(3),
    ]
    rate_files.land_latest_files(responses_df.filter("body = 'older'"), lake)

    file_contents = {
        file.name: file.read_text() for file in Path(lake.rate_folder).iterdir()
    }
    assert file_contents == {"2024-01-02.json": "newer", "2024-01-04.json": ""}
    assert collect_sorted_rows(
        rate_files.read_landed_files(lake), "body", "landing_id", "landings"
    ) == [("", 3, 1), ("newer", 2, 2)]


def test_rate_history_load_writes_invalid_records_to_error_table(lake):
    rate_files.land_latest_files(
        landings(
            (1, make_rate_document(1, SGD=1.3, EUR="n/a")), (2, ""), (3, '{"base"')
        ),
        lake,
    )
    assert collect_sorted_rows(rate_files.load_history(lake).read()) == [
        (day(1), "SGD", "USD", 1.3),
        (day(1), "USD", "USD", 1.0),
    ]
    assert collect_sorted_rows(rate_files.get_rate_errors_table(lake).read()) == [
        (day(1), "unusable_rate", "EUR", "n/a"),
        (day(2), "unreadable_document", None, ""),
        (day(3), "unreadable_document", None, '{"base"'),
    ]


def test_medallion_pipeline_deduplicates_redelivered_file_and_recovers_from_crashes(
    spark, lake, tmp_path
):
    deliveries_dir = tmp_path / "deliveries"
    rates_dir = tmp_path / "rates"
    lines = [
        HEADER,
        "1,1,2024-01-01,,,,5,usd,,,",
        "2,1,2024-01-01,,,,5,,,,",
        "3,1,2024-01-02,,,,,,7,USD,",
        "4,1,cut",
    ]
    deliveries_dir.mkdir()
    for name in ("first.csv", "again.csv"):
        (deliveries_dir / name).write_text("\n".join(lines))
    rates_dir.mkdir()
    (rates_dir / "2024-01-01.json").write_text(make_rate_document(1, SGD=2))

    run_with_simulated_crashes(
        lambda: MedallionPipeline(lake).build(
            str(deliveries_dir), str(rates_dir), "stopped"
        )
    )
    assert collect_sorted_rows(
        spark.table("stopped_silver"), "txn_id", "withdrawal_sgd"
    ) == [(1, 10.0), (3, 0.0)]
    assert collect_sorted_rows(spark.table("stopped_gold")) == [
        (day(1), 2, 1, 1, 10.0, 0.0)
    ]
