"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tallyfx.functions.dates import is_in_dates
from tallyfx.operators.conversion import to_currency
from tallyfx.operators.skew import broadcast_if_small
from tallyfx.operators.validation import filter_accepted
from tallyfx.queries import accounts, reports
from tallyfx.queries.shared import load_sgd_postings
from tallyfx.sources.inputs import InputReader
from tests.support.comparison import get_physical_plan
from tests.support.conditions import configured
from tests.support.rows import day, make_constant_rate_sheets


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def find_ledger_scan(plan: str) -> str:
    (scan,) = (line for line in plan.splitlines() if "ledger_entries" in line)
    return scan


def test_conversion_uses_one_broadcast_join_without_shuffle_or_python_udf(
    spark, data_dir
):
    plan = get_physical_plan(
        to_currency(
            filter_accepted(InputReader(spark, data_dir).ledger()),
            broadcast_if_small(make_constant_rate_sheets()),
        )
    )
    assert re.findall(r"\w*(?:Join|Exchange|Python)", plan) == [
        "BroadcastHashJoin",
        "BroadcastExchange",
    ]


def test_report_prunes_unused_columns(spark, data_dir):
    read_schema = find_ledger_scan(
        get_physical_plan(reports.monthly_withdrawals_sgd(spark, data_dir))
    ).partition("ReadSchema")[2]
    money_columns = [
        f"{side}_{field}"
        for side in ("withdrawal", "deposit")
        for field in ("amt", "currency")
    ]
    assert re.findall(r"(\w+):\w", read_schema) == ["txn_date", *money_columns]


@pytest.mark.parametrize("days", [[day(5)], [day(5), day(9)]])
def test_date_filter_is_pushed_down_through_conversion(spark, data_dir, days):
    plan = get_physical_plan(
        load_sgd_postings(spark, data_dir).filter(is_in_dates("txn_date", days))
    )
    assert (
        "GreaterThanOrEqual(txn_date,2024-01-05)"
        in find_ledger_scan(plan).partition("PushedFilters")[2]
    )


@pytest.mark.parametrize(
    "query",
    [
        accounts.account_monthly_statement,
        accounts.rolling_account_flows,
        accounts.foreign_spending_trips,
    ],
)
def test_postings_are_hash_aggregated_before_shuffle_by_account(spark, data_dir, query):
    plan_above_join = get_physical_plan(query(spark, data_dir)).partition(
        "BroadcastHashJoin"
    )[0]
    assert re.findall(r"\b(Exchange|Sort|\w+Aggregate|Window)\b", plan_above_join)[
        -2:
    ] == ["Exchange", "HashAggregate"]
