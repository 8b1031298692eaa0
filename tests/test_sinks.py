"""Tests for table sinks, the catalog and scratch directories."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallyfx.sinks import batch_log, catalog
from tallyfx.sinks.distinct_log import DeduplicationLog
from tallyfx.sinks.folders import ScratchFolder, materialize, new_work_folder, run_scope
from tallyfx.sinks.layouts import by_date, by_day, by_hash, by_month, by_year_month_day
from tallyfx.sinks.table import Table
from tests.support.comparison import list_data_files, collect_sorted_rows
from tests.support.conditions import Stopped, run_with_simulated_crashes
from tests.support.rows import day, make_df

SCHEMA = "id BIGINT, note STRING, txn_date DATE"


def make_notes_df(*rows: tuple[int, str, int]):
    return make_df(
        SCHEMA, [(key, note, day(day_number)) for key, note, day_number in rows]
    )


def read_stored_notes(table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "id", "note")


@pytest.fixture
def table(lake) -> Table:
    notes_table = lake.table("notes", SCHEMA, by_date("txn_date"))
    notes_table.overwrite(make_notes_df((1, "a", 1), (2, "b", 1), (3, "c", 2)))
    return notes_table


def test_missing_table_reads_as_empty_with_declared_schema(lake):
    df = lake.table("absent", SCHEMA, by_date("txn_date")).read()
    assert df.dtypes == [("id", "bigint"), ("note", "string"), ("txn_date", "date")]
    assert df.isEmpty()


@pytest.mark.parametrize("layout", [by_date, by_day, by_month, by_year_month_day])
def test_replace_days_overwrites_only_given_days_and_clears_those_without_rows(
    lake, layout
):
    table = lake.table("notes", SCHEMA, layout("txn_date"))
    table.overwrite(make_notes_df((1, "old", 1), (2, "gone", 2), (3, "kept", 3)))
    table.replace_days(make_notes_df((1, "new", 1)), [day(1), day(2)])
    assert read_stored_notes(table) == [(1, "new"), (3, "kept")]


def test_read_days_scans_only_matching_partitions(table):
    assert {
        Path(file).parent.name
        for file in table.read_days([day(2), day(9)]).inputFiles()
    } == {f"txn_date={day(2)}"}


def test_upsert_and_delete_match_on_key(lake):
    table = lake.table("notes", SCHEMA, by_hash("id", 2))
    table.upsert(make_notes_df((1, "a", 1), (2, "b", 1), (3, "c", 1)), ["id"])
    table.upsert(make_notes_df((2, "new", 5), (4, "d", 1)), ["id"])
    table.delete(make_notes_df((1, "", 1)), ["id"])
    assert read_stored_notes(table) == [(2, "new"), (3, "c"), (4, "d")]


def test_new_keys_are_appended_without_rewriting_their_partition(table):
    existing_files = list_data_files(f"{table.path}/txn_date={day(2)}")
    table.upsert_mostly_new(make_notes_df((1, "new", 1), (4, "d", 2)), ["id"])
    assert read_stored_notes(table) == [(1, "new"), (2, "b"), (3, "c"), (4, "d")]
    assert existing_files < list_data_files(table.path)


def test_upsert_retry_after_crash_does_not_duplicate_new_keys(table):
    run_with_simulated_crashes(
        lambda: table.upsert_mostly_new(make_notes_df((4, "d", 2)), ["id"])
    )
    assert read_stored_notes(table) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_update_recovers_from_crash_during_partition_overwrite_without_data_loss(table):
    partition_dir = f"txn_date={day(1)}"

    def delete_partition_and_crash(*_, **__):
        for file in list_data_files(f"{table.path}/{partition_dir}"):
            file.unlink()
        raise Stopped

    with mock.patch.object(Table, "_write", delete_partition_and_crash), pytest.raises(
        Stopped
    ):
        table.update([partition_dir], lambda df: df.withColumn("note", F.upper("note")))
    table.recover()
    assert read_stored_notes(table) == [(1, "A"), (2, "B"), (3, "c")]

    table.replace(make_notes_df((1, "later", 1)))
    table.recover()
    assert read_stored_notes(table) == [(1, "later"), (3, "c")]


def test_crawl_registers_each_partition_once_without_rewriting_files(spark, table):
    assert catalog.crawl(catalog.discover_table(spark, table.path), "crawled") == [
        f"txn_date={day(1)}",
        f"txn_date={day(2)}",
    ]
    table.replace(make_notes_df((4, "d", 3)))
    files_before = list_data_files(table.path)
    assert spark.table("crawled").count() == 3
    assert catalog.crawl(table, "crawled") == [f"txn_date={day(3)}"]
    assert catalog.crawl(table, "crawled") == []
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM crawled WHERE txn_date = '2024-01-03'")
    ) == [(4, "d", day(3))]
    assert list_data_files(table.path) == files_before


def test_crawl_adds_new_columns_retains_missing_columns_and_rejects_type_conflicts(
    spark, table
):
    def write_partition_and_crawl(day_number, **columns):
        make_notes_df((day_number + 2, "", day_number)).select("id").withColumns(
            columns
        ).write.parquet(f"{table.path}/txn_date={day(day_number)}", "overwrite")
        return catalog.crawl(catalog.discover_table(spark, table.path), "evolving")

    catalog.crawl(table, "evolving")
    write_partition_and_crawl(1, fee=F.lit(0.5))
    write_partition_and_crawl(2)
    expected = [(3, None, 0.5), (4, None, None)]
    assert (
        collect_sorted_rows(spark.sql("SELECT id, note, fee FROM evolving")) == expected
    )
    with pytest.raises(
        catalog.SchemaConflictError, match="fee is both double and string"
    ):
        write_partition_and_crawl(3, fee=F.lit("none"), tax=F.lit(1))
    with pytest.raises(
        catalog.SchemaConflictError, match="note is both string and int"
    ):
        write_partition_and_crawl(3, note=F.lit(1), tax=F.lit(1))
    assert collect_sorted_rows(spark.table("evolving").drop("txn_date")) == expected


def test_discover_table_finds_nested_partitions_and_skips_empty_directory(spark, lake):
    table = lake.table("notes", SCHEMA, by_year_month_day("txn_date"))
    assert catalog.discover_table(spark, table.path) is None
    table.overwrite(make_notes_df((1, "a", 32)))
    assert collect_sorted_rows(catalog.discover_table(spark, table.path).read()) == [
        (1, "a", day(32), 2024, 2, 1)
    ]


def test_deduplication_log_stores_each_key_once_when_batch_is_replayed(lake):
    log = DeduplicationLog(lake, "log", SCHEMA, "id", "txn_date")
    log.admit(make_notes_df((1, "a", 1), (1, "a", 1)), 0)
    for _ in range(2):
        assert sorted(log.admit(make_notes_df((1, "a", 1), (2, "b", 40)), 1)) == [
            day(1),
            day(40),
        ]
    assert read_stored_notes(log) == [(1, "a"), (2, "b")]


def test_file_count_stays_bounded_across_batches(lake, monkeypatch):
    monkeypatch.setattr(batch_log, "SLOTS", 2)
    log = DeduplicationLog(lake, "log", SCHEMA, "id", "txn_date")
    for batch_id in (0, 1, 2, 2, 3, 4, 6):
        log.admit(make_notes_df((0, "a", 1), (batch_id, "a", 1)), batch_id)
        assert len(list_data_files(log.path)) <= 3
    assert read_stored_notes(log) == [(key, "a") for key in (0, 1, 2, 3, 4, 6)]


def test_upsert_log_keeps_latest_row_per_key_across_compactions_and_crashes(
    lake, monkeypatch
):
    monkeypatch.setattr(batch_log, "SLOTS", 2)
    log = batch_log.UpsertLog(lake, "log", SCHEMA, by_month("txn_date"), ["id"])
    log.put(
        make_notes_df((1, "a", 1), (2, "b", 1), (3, "c", 40)),
        instead_of=make_notes_df(),
    )
    log.put(make_notes_df((1, "moved", 40)), instead_of=make_notes_df((1, "", 1)))
    log.put(make_notes_df(), instead_of=make_notes_df((2, "", 1), (3, "", 40)))
    run_with_simulated_crashes(
        lambda: log.put(
            make_notes_df((2, "back", 2), (1, "newest", 41)),
            instead_of=make_notes_df((1, "", 40)),
        )
    )
    assert read_stored_notes(log) == [(1, "newest"), (2, "back")]


def test_failed_update_verification_leaves_table_unchanged_and_no_staged_files(table):
    files_before = list_data_files(table.path)
    with pytest.raises(Stopped):
        table.update(
            [f"txn_date={day(1)}"],
            lambda df: df.limit(1),
            verify=mock.Mock(side_effect=Stopped),
        )
    assert list_data_files(table.path) == files_before


def test_run_scope_cleans_up_only_its_own_materialized_data(spark):
    outer_df = materialize(make_notes_df((1, "a", 1)))
    files_before = list_data_files(spark.conf.get("spark.checkpoint.dir"))
    with run_scope():
        assert materialize(outer_df).count() == 1
    assert list_data_files(spark.conf.get("spark.checkpoint.dir")) == files_before


def test_scratch_folder_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_df = ScratchFolder(spark).save(make_notes_df((1, "a", 1)))
    with ScratchFolder(spark) as scratch:
        scratch.save(make_notes_df((2, "b", 1)))
        assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.path).exists()
    assert other_df.count() == 1


def test_new_work_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(mock_spark, "job")
