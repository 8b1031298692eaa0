"""Tests for payee entity resolution. All names and their corrupted variants are synthetic."""

import pytest

from tallyfx.operators.payees import spending_by_payee, with_payees
from tallyfx.queries.learning import payee_spending
from tallyfx.queries.reports import monthly_withdrawals_sgd
from tests.support.comparison import (
    list_data_files,
    get_physical_plan,
    count_parquet_rows,
    collect_sorted_rows,
)
from tests.support.conditions import configured
from tests.support.rows import make_df, ledger, make_posting

BAKERY = "WOBBLETON BAKERY"
BOOKS = "WOBBLETON BOOKS"


def test_resolves_name_variants_without_merging_distinct_payees():
    expected = {
        "CARD WOBBLETON BAKERY #12": BAKERY,
        "qr pay  Wobbleton   Bakery": BAKERY,
        "CARD WOBBLETON BAK": BAKERY,
        "CARD WOBLETON BAKERY": BAKERY,
        "ONLINE WOBBLETON BAKERY thanks " + "and more " * 500: BAKERY,
        "CARD WOBBLETON BOOKS": BOOKS,
        "REFUND WOBBLETON BOOKS thanks; see note": BOOKS,
        "CARD WOBBLETON BOOKS see advice": BOOKS,
        "TRF TO ZIMMIT REF T1": "ZIMMIT",
        "CHEQUE ZIMMIT\nsecond line": "ZIMMIT",
        "TRF TO ZIMMAT REF T2": "ZIMMAT",
        "LATE FEE": "BANK",
        "?!": None,
        None: None,
    }
    frequent_details = ["CARD WOBBLETON BAKERY #12", "CARD WOBBLETON BOOKS"] * 60
    ledger_df = ledger(
        *(make_posting(details=text) for text in [*expected, *frequent_details])
    )
    resolved = collect_sorted_rows(with_payees(ledger_df), "details", "payee")
    assert len(resolved) == len(expected) + len(frequent_details)
    assert dict(resolved) == expected


def test_postings_with_few_name_variants_are_not_materialized_or_shuffled(spark):
    ledger_df = ledger(
        *(make_posting(details=f"CARD {name}") for name in (BAKERY, BOOKS) * 50)
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(with_payees(ledger_df))
    assert count_parquet_rows(list_data_files(checkpoint_dir) - files_before) == 2
    assert "Exchange hashpartitioning" not in plan


def test_aggregates_spending_by_payee():
    rows = [
        ("shop", BOOKS, 1, 2.0),
        ("shop", BOOKS, 1, None),
        ("shop", BOOKS, 2, 3.0),
        ("party", None, 1, 9.0),
    ]
    withdrawals = make_df(
        "payee_kind STRING, payee STRING, account_id BIGINT, withdrawal_sgd DOUBLE",
        rows,
    )
    assert collect_sorted_rows(spending_by_payee(withdrawals)) == [
        ("party", "(unknown)", 1, 0, 1, 9.0),
        ("shop", BOOKS, 3, 1, 2, 5.0),
    ]


@pytest.mark.parametrize("copies", [1, 70])
def test_resolves_truncated_names_regardless_of_frequency_or_length(copies):
    name_counts = {
        "ZED": 5,
        "ZEDDLE M": 9,
        "ZEDDLE MART": 1,
        "WOBBLETON B": 9,
        BAKERY: 1,
        BOOKS: 2,
    }
    ledger_df = ledger(
        *(
            make_posting(details=f"CARD {name}")
            for name, count in name_counts.items()
            for _ in range(count * copies)
        )
    )
    resolved = dict(collect_sorted_rows(with_payees(ledger_df), "details", "payee"))
    assert [resolved[f"CARD {name}"] for name in name_counts] == [
        *["ZEDDLE MART"] * 3,
        BOOKS,
        BAKERY,
        BOOKS,
    ]


def test_payee_spending_reconciles_with_monthly_withdrawals(spark, data_root):
    by_payee, by_month = (
        query(spark, str(data_root / "sf0.001"))
        for query in (payee_spending, monthly_withdrawals_sgd)
    )
    expected = (
        by_month.groupBy()
        .sum("total_withdrawal_sgd", "withdrawal_count", "unconverted_count")
        .first()
    )
    actual = (
        by_payee.groupBy()
        .sum("spent_sgd", "payment_count", "unconverted_count")
        .first()
    )
    assert tuple(actual) == pytest.approx(tuple(expected))
