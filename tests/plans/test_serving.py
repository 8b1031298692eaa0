"""Tests for the star schema and the inverted index."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tallyfx.plans import warehouse
from tallyfx.plans.retention import RetentionManager
from tallyfx.plans.search import InvertedIndex
from tests.support.comparison import list_data_files, collect_sorted_rows
from tests.support.rows import (
    RATES,
    day,
    deposit,
    make_sgd_ledger,
    ledger,
    make_posting,
    make_rate_sheets,
    withdrawal,
)


def postings():
    return make_sgd_ledger(
        withdrawal(2.0, "usd", details="CARD SHOP"),
        deposit(1.0, "XXX", on=40, account_id=None),
        make_posting(),
    )


def test_each_fact_joins_exactly_one_row_per_dimension_after_reload(lake):
    target = warehouse.FolderWarehouse(lake, "star")
    warehouse.load_star_schema(
        make_sgd_ledger(deposit(9.0, on=100)), make_rate_sheets({3: RATES}), target
    )
    warehouse.load_star_schema(postings(), make_rate_sheets({3: RATES}), target)

    facts_df = target.read("fact_movement")
    for dimension in ("date", "account", "currency", "channel"):
        facts_df = facts_df.join(target.read(f"dim_{dimension}"), f"{dimension}_key")
    assert collect_sorted_rows(facts_df, "txn_id", "calendar_date", "account_id") == [
        (1, day(1), 1),
        (2, day(40), None),
    ]
    assert collect_sorted_rows(warehouse.build_monthly_overview(target)) == [
        (day(1), "USD", "card", "withdrawal", 1, 0, 4.0),
        (day(32), "XXX", "other", "deposit", 1, 1, 0.0),
    ]


def test_jdbc_warehouse_writes_dimensions_before_facts(spark):
    # Dummy JDBC URL; no connection is made.
    target = warehouse.JdbcWarehouse(
        spark, "jdbc:example://warehouse.invalid/bank", "ledger"
    )
    with mock.patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        warehouse.load_star_schema(postings(), make_rate_sheets({3: RATES}), target)
    table_prefixes = [call.args[1].rpartition("_")[0] for call in mock_jdbc.mock_calls]
    assert table_prefixes == ["ledger_dim"] * 4 + ["ledger_fact"] * 3


def test_jdbc_warehouse_rejects_partial_load(lake):
    with pytest.raises(ValueError, match="loaded whole"):
        # Dummy JDBC URL; no connection is made.
        warehouse.open_warehouse(
            lake, "ledger", "jdbc:example://warehouse.invalid/bank", [day(1)]
        )


def test_partial_load_preserves_other_months_and_updates_dimensions(lake):
    january_rows = [deposit(1.0, "USD", on=5), deposit(1.0, "EUR", on=6)]
    later_rows = [deposit(1.0, "EUR", on=40), deposit(1.0, "XXX", on=70, account_id=2)]
    full_warehouse = warehouse.FolderWarehouse(lake, "monthly")
    warehouse.load_star_schema(
        make_sgd_ledger(*january_rows, *later_rows),
        make_rate_sheets({3: RATES}),
        full_warehouse,
    )
    january_partition = lake.folder("warehouse/fact_movement/month_key=202401")
    january_files = list_data_files(january_partition)

    corrected_df = make_sgd_ledger(
        deposit(7.0, "USD", on=41), deposit(8.0, "USD", on=42, account_id=3)
    )
    for _ in range(2):
        target = warehouse.FolderWarehouse(lake, "monthly", [day(40), day(70)])
        warehouse.load_star_schema(corrected_df, make_rate_sheets({3: RATES}), target)

    assert january_files and list_data_files(january_partition) == january_files
    facts_df = full_warehouse.read("fact_movement")
    assert collect_sorted_rows(facts_df, "month_key", "amount") == [
        (202401, 1.0),
        (202401, 1.0),
        (202402, 7.0),
        (202402, 8.0),
    ]
    assert collect_sorted_rows(
        full_warehouse.read("dim_account"),
        "account_id",
        "first_date",
        "last_date",
        "main_currency",
    ) == [
        (1, day(5), day(41), "USD"),
        (3, day(42), day(42), "USD"),
    ]
    activity_df = full_warehouse.read("fact_activity").join(
        full_warehouse.read("dim_date"), "date_key"
    )
    assert collect_sorted_rows(
        activity_df, "calendar_date", "account_id", "currency", "legs"
    ) == [
        (day(1), 1, "EUR", 1),
        (day(1), 1, "USD", 1),
        (day(32), 1, "USD", 1),
        (day(32), 3, "USD", 1),
    ]


def test_search_requires_all_tokens_as_whole_words_and_prunes_buckets(lake):
    texts = [
        "FEE, late: late-fee",
        "late fees",
        "late late",
        "filler " * 700 + "CAFÉ",
        "cafe",
        None,
    ]
    index = InvertedIndex(lake)
    index.build(ledger(*(make_posting(details=text) for text in texts)))

    results_df = index.search(["Late  fee!", "café", "?"])
    assert collect_sorted_rows(results_df, "search_text", "txn_id", "hit_count") == [
        ("Late  fee!", 1, 4),
        ("café", 4, 1),
    ]
    assert (
        len(index.search(["café"]).inputFiles())
        == 1
        < len(list_data_files(index.table.path))
    )


def test_reindexing_day_replaces_its_tokens_and_preserves_other_months(lake):
    def list_january_files():
        return [
            file
            for file in sorted(list_data_files(index.table.path))
            if "period=202401" in str(file)
        ]

    index = InvertedIndex(lake)
    index.build(
        ledger(
            *(
                deposit(1.0, on=day_number, details="late fee")
                for day_number in (1, 40, 41)
            )
        )
    )
    january_files = list_january_files()
    corrected_df = ledger(
        deposit(1.0, on=40, details="refund"), deposit(1.0, on=2, details="refund")
    )
    for _ in range(2):
        index.replace_days(corrected_df, [day(40)])

    results_df = index.search(["late fee", "refund"])
    assert collect_sorted_rows(results_df, "search_text", "txn_date", "hit_count") == [
        ("late fee", day(1), 2),
        ("late fee", day(41), 2),
        ("refund", day(40), 1),
    ]
    assert january_files and list_january_files() == january_files


def test_erased_account_is_excluded_from_search_results(lake):
    ledger_df = ledger(
        deposit(1.0, on=1, details="rent"),
        deposit(1.0, on=9, details="rent", account_id=2),
    )
    retention = RetentionManager(lake)
    index = InvertedIndex(lake)
    retention.fill(ledger_df, make_rate_sheets({3: RATES}))
    index.build(ledger_df)
    retention.erase(day(5))
    assert collect_sorted_rows(index.search(["rent"]), "account_id") == [(2,)]
