"""Tests for table maintenance, using deliberately introduced duplicates, small files and schema drift."""

from pathlib import Path

import pytest

from tallyfx.plans import maintenance
from tallyfx.sinks.layouts import by_date
from tests.support.comparison import (
    list_data_files,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.conditions import run_with_simulated_crashes
from tests.support.rows import day, make_df

SCHEMA = "txn_id BIGINT, txn_date DATE"


@pytest.fixture
def appended(lake):
    """Return a table whose second date partition was loaded twice."""
    table = lake.table("appended", SCHEMA, by_date("txn_date"))
    table.overwrite(make_df(SCHEMA, [(1, day(1)), (2, day(2)), (3, day(2))]))
    make_df(SCHEMA, [(2, day(2)), (3, day(2))]).write.mode("append").partitionBy(
        "txn_date"
    ).parquet(table.path)
    return table


def test_deduplication_rewrites_only_affected_partitions_and_is_idempotent(appended):
    unaffected_files = list_data_files(f"{appended.path}/txn_date={day(1)}")
    assert collect_sorted_rows(maintenance.deduplicate_table(appended)) == [
        (day(1), 1, 1, False),
        (day(2), 4, 2, True),
    ]
    files_after_dedup = list_data_files(appended.path)
    assert collect_sorted_values(
        maintenance.deduplicate_table(appended), "repaired"
    ) == [False, False]
    assert unaffected_files < files_after_dedup == list_data_files(appended.path)
    assert collect_sorted_values(appended.read(), "txn_id") == [1, 2, 3]


def test_compaction_merges_small_files_and_keeps_every_row(appended):
    assert maintenance.compact(appended) == [f"txn_date={day(2)}"]
    assert len(list_data_files(appended.path)) == 2
    assert collect_sorted_values(appended.read(), "txn_id") == [1, 2, 2, 3, 3]


@pytest.mark.usefixtures("as_if_large")
def test_compaction_minimizes_file_count_and_recovers_from_crashes(lake):
    table = lake.table("scattered", SCHEMA, by_date("txn_date"))
    rows = [(n // 2, day(1 + n // 250)) for n in range(251)]
    make_df(SCHEMA, rows).write.option("maxRecordsPerFile", 20).partitionBy(
        "txn_date"
    ).parquet(table.path)
    run_with_simulated_crashes(lambda: maintenance.compact(table, rows_per_file=100))
    assert maintenance.count_files_per_partition(table) == {
        f"txn_date={day(1)}": 3,
        f"txn_date={day(2)}": 1,
    }
    assert collect_sorted_rows(table.read()) == rows
    assert maintenance.compact(table, rows_per_file=100) == []


def test_compaction_rejects_streaming_sink_output(appended):
    Path(appended.path, "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="written by a stream"):
        maintenance.compact(appended)


def test_migrates_drifted_partitions_to_declared_schema(lake):
    partitions = {
        "month=1": ("value_date DATE, chq_no DOUBLE", [(1, day(1), day(2), 7.0)]),
        "month=2": (
            "value_date STRING, chq_no STRING",
            [(2, day(32), "03-01-2024", "8.0"), (3, day(32), "?", "8.5")],
        ),
        "month=3": ("value_date STRING, chq_no INT", [(4, day(61), "2024-01-04", 9)]),
    }
    for partition, (columns_ddl, rows) in partitions.items():
        make_df(f"txn_id BIGINT, txn_date DATE, {columns_ddl}", rows).write.parquet(
            lake.folder(f"drifted/{partition}")
        )
    migrated_table = maintenance.migrate_drifted_partitions(
        lake.folder("drifted"), lake
    )
    assert collect_sorted_rows(
        migrated_table.read(), "txn_id", "value_date", "chq_no", "stored_as"
    ) == [
        (1, day(2), 7, "date"),
        (2, day(3), 8, "text"),
        (3, None, None, "text"),
        (4, day(4), 9, "text"),
    ]
