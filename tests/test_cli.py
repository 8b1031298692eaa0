"""End-to-end CLI tests, from argument parsing to output tables."""

import os

import pytest
from pyspark.errors import AnalysisException

from tallyfx.cli import main
from tallyfx.plans.backfill import get_run_log
from tallyfx.plans.changes import LedgerReplica
from tallyfx.plans.incremental import IncrementalLoad
from tallyfx.queries.registry import QUERIES
from tallyfx.streaming.deliveries import DeliveryImport
from tallyfx.streaming.following import RateRestatementJob
from tallyfx.streaming.joined import OpeningRateJoin
from tests.support.comparison import (
    list_data_files,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.rows import (
    make_timestamp,
    make_change_record,
    changes,
    day,
    deposit,
    make_rate_document,
    landings,
    ledger,
    messages,
)


@pytest.fixture
def run(lake, tmp_path):
    """Provide a function that runs a CLI command, replacing placeholders with paths to the lake and test inputs."""
    inputs = {
        "ledger_entries": ledger(
            deposit(4.0, "USD", details="Refund"),
            deposit(6.0, "USD", on=2, details="REFUND"),
            deposit(1.0, None, on=2),
        ),
        "rate_files": landings(
            (1, make_rate_document(1, SGD=2)), (2, make_rate_document(2, SGD=3))
        ),
        "ledger_changes": changes(
            make_change_record(1, "U", 3, 5, deposit(1.0, "USD", on=2))
        ),
        "rate_messages": messages((1, make_timestamp(1), make_rate_document(1, SGD=5))),
    }
    paths = {name: f"{tmp_path}/{name}.parquet" for name in inputs}
    for name, df in inputs.items():
        df.coalesce(1).write.parquet(paths[name])
    return lambda command: main(
        [arg.format(lake=lake.root, data=tmp_path, **paths) for arg in command.split()]
    )


def test_daily_pipeline_from_rate_landing_to_catalog(spark, run):
    run("land-rates --lake {lake} --landings {rate_files}")
    run(
        "daily --lake {lake} --ledger {ledger_entries} --run-date 2024-01-02 --target SGD"
    )
    run("crawl --folder {lake}/processed_sgd --table published")
    assert collect_sorted_rows(spark.table("published"), "txn_id", "deposit_sgd") == [
        (2, 18.0)
    ]
    with pytest.raises(RuntimeError, match="2024-01-01: rows_missing"):
        run("reconcile --lake {lake} --ledger {ledger_entries} --target SGD")


def test_csv_files_are_imported_once_regardless_of_mtime_and_feed_downstream_loads(
    lake, run, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for txn_id, mtime in {1: 1_700_000_000, 2: 1_600_000_000}.items():
        csv_path = tmp_path / "inbox" / f"{txn_id}.csv"
        # Synthetic CSV records; the second is deliberately truncated.
        csv_path.write_text(f"{txn_id},1,2024-01-01,,7.0,02-01-2024,5,USD,,,\n9,1,20")
        os.utime(csv_path, (mtime, mtime))
        run("import-csv --lake {lake} --deliveries {data}/inbox")
        run("incremental --lake {lake} --ledger {lake}/imported/ledger")
    assert collect_sorted_rows(
        IncrementalLoad(lake).processed.read(), "txn_id", "load_run"
    ) == [(1, 1), (2, 2)]
    run("daily --lake {lake} --ledger {lake}/imported/ledger --run-date 2024-01-01")
    assert collect_sorted_rows(
        lake.processed().read(), "txn_id", "chq_no", "value_date"
    ) == [(1, 7, day(2)), (2, 7, day(2))]
    assert (
        collect_sorted_values(DeliveryImport(lake).quarantine.read(), "corrupt_line")
        == ["9,1,20"] * 2
    )
    run("validate --lake {lake} --ledger {lake}/imported/ledger")
    run("load-bronze --lake {lake} --table from_deliveries")
    assert collect_sorted_values(lake.bronze.read(), "txn_id") == [1, 2]


def test_validated_rows_are_loaded_into_bronze(spark, run):
    run("validate --lake {lake} --ledger {ledger_entries}")
    run("load-bronze --lake {lake} --table handed_over")
    run("repair-bronze --lake {lake}")
    assert collect_sorted_values(spark.table("handed_over"), "txn_id") == [1, 2]


def test_backfill_and_incremental_loads_record_progress(lake, run):
    run(
        "backfill --lake {lake} --ledger {ledger_entries} --start 2024-01-02 --end 2024-01-03"
    )
    assert collect_sorted_rows(get_run_log(lake).read(), "run_date", "rows_stored") == [
        (day(2), 1),
        (day(3), 0),
    ]
    run("incremental --lake {lake} --ledger {ledger_entries}")
    assert IncrementalLoad(lake).progress() == (1, "2024-01-02 12:00:00")


def test_corrections_propagate_to_replica_and_warehouse(spark, lake, run):
    run(
        "merge-changes --lake {lake} --changes {ledger_changes} --ledger {ledger_entries}"
    )
    assert (
        collect_sorted_values(LedgerReplica(lake).read(), "deposit_currency")
        == ["USD"] * 3
    )

    run("normalize --lake {lake} --ledger {ledger_entries} --target SGD")
    run("reconcile --lake {lake} --ledger {ledger_entries} --target SGD")
    run("release-rejected --lake {lake} --changes {ledger_changes}")
    run("reconcile --lake {lake} --ledger {ledger_entries} --target SGD")
    run("compact --folder {lake}/processed_sgd")
    run("restate --lake {lake} --landings {rate_files}")
    run("load-warehouse --lake {lake} --table corrected")
    assert collect_sorted_values(
        spark.table("corrected_fact_movement"), "amount_sgd"
    ) == [3.0, 8.0, 18.0]
    run(
        "load-warehouse --lake {lake} --table corrected --start 2024-01-02 --end 2024-01-02"
    )
    assert collect_sorted_values(
        spark.table("corrected_fact_movement"), "amount_sgd"
    ) == [3.0, 8.0, 18.0]


def test_search_returns_matches_from_indexed_dates_only(spark, run, tmp_path):
    run("land-rates --lake {lake} --landings {rate_files}")
    run("normalize --lake {lake} --ledger {ledger_entries}")
    for name, date_args, expected in (
        ("some", "--start 2024-01-02 --end 2024-01-02", [2]),
        ("all", "", [1, 2]),
    ):
        run("index-words --lake {lake} " + date_args)
        run("search --lake {lake} --words refund --output {data}/" + name)
        assert (
            collect_sorted_values(spark.read.parquet(f"{tmp_path}/{name}"), "txn_id")
            == expected
        )
    with pytest.raises(ValueError, match="date range"):
        run("index-words --lake {lake} --start 2024-01-02")


def test_restate_after_normalize_rewrites_no_files(lake, run):
    run("land-rates --lake {lake} --landings {rate_files}")
    run(
        "normalize --lake {lake} --ledger {ledger_entries} --target SGD --quarantine-by month"
    )
    files_before = list_data_files(lake.processed("SGD").path)
    run("restate --lake {lake} --landings {rate_files}")
    assert list_data_files(lake.processed("SGD").path) == files_before
    assert lake.quarantine.stored_partitions() == ["period=202401"]

    run("erase-expired --lake {lake} --cutoff 2025-01-01 --quarantine-by month")
    assert lake.processed("SGD").read().isEmpty() and lake.quarantine.read().isEmpty()


def test_command_cleans_up_checkpoint_files(spark, run):
    files_before = list_data_files(spark.conf.get("spark.checkpoint.dir"))
    run("query --name repeated_postings --data {data}")
    assert list_data_files(spark.conf.get("spark.checkpoint.dir")) == files_before


def test_streaming_commands_process_available_data_and_exit(spark, lake, run):
    run("stream-rates --lake {lake} --rate-job landed_rates --topic {rate_messages}")
    run(
        "stream-ledger --lake {lake} --ledger-job daily_totals --ledger {ledger_entries}"
    )
    assert collect_sorted_values(
        spark.read.parquet(lake.folder("daily_totals/gold")), "deposits_sgd"
    ) == [0.0, 20.0]
    run(
        "topic-to-processed --lake {lake} --ledger {ledger_entries} --topic {rate_messages}"
    )
    assert collect_sorted_values(
        spark.read.parquet(lake.folder("processed_from_topic")), "deposit_sgd"
    ) == [None, 20.0]
    run(
        "stream-opening-rates --lake {lake} --ledger {ledger_entries} --topic {rate_messages}"
    )
    assert collect_sorted_values(OpeningRateJoin(lake).result(), "status") == [
        "released",
        "waiting",
    ]
    run("follow-rates --lake {lake} --ledger {ledger_entries} --landings {rate_files}")
    assert collect_sorted_values(RateRestatementJob(lake).result(), "deposit_sgd") == [
        8.0,
        18.0,
    ]


def test_query_result_is_printed_or_written(spark, lake, run, capsys):
    run("query --name monthly_withdrawals_sgd --data {data}")
    assert "total_withdrawal_sgd" in capsys.readouterr().out
    run(
        "query --name top_accounts_by_monthly_deposit --data {data} --output {lake}/top"
    )
    assert collect_sorted_rows(spark.read.parquet(lake.folder("top"))) == [
        (1, 1, 26.0, 1)
    ]


def test_all_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert (
        dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        ).keys()
        == QUERIES.keys()
    )


def test_failures_are_not_swallowed(lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main(
            [
                "daily",
                "--lake",
                lake.root,
                "--ledger",
                lake.folder("absent"),
                "--run-date",
                "2024-01-01",
            ]
        )


def test_daily_requires_explicit_run_date(lake):
    with pytest.raises(SystemExit):
        main(["daily", "--lake", lake.root, "--ledger", lake.folder("ledger")])
