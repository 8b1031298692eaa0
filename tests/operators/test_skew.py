"""Tests for skew handling. Splitting hot keys must change the partitioning without changing the results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyfx.operators.skew import (
    BROADCAST_BYTES_SETTING,
    OrderedBlocks,
    KeySalter,
    broadcast_if_small,
    add_global_row_number,
    split_hot_keys,
)
from tests.support.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.conditions import configured
from tests.support.rows import make_df, make_constant_rate_sheets

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 3000
ORDER_COLUMNS = ["time", "id"]


@pytest.fixture
def events():
    """Return skewed events: half on one hot key, mostly with the same time, and a quarter on the null key."""
    rng = random.Random(0)

    def make_event(event_id):
        key = rng.choices(["hot", None, str(rng.randrange(200))], [2, 1, 1])[0]
        return (
            key,
            rng.choice([5, 5, rng.randrange(10)]),
            event_id,
            rng.choice([None, rng.randint(-9, 9)]),
        )

    return make_df(
        "key STRING, time INT, id INT, value INT", map(make_event, range(ROW_COUNT))
    )


@pytest.fixture
def blocks(events):
    return OrderedBlocks(events, ["key"], ORDER_COLUMNS)


def make_reference_window():
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


def test_block_sizes_are_bounded(blocks):
    assert (
        max(
            collect_sorted_values(
                blocks.rows.groupBy(*blocks.block_keys).count(), "count"
            )
        )
        < ROW_COUNT / 8
    )


def test_uniformly_distributed_keys_are_not_split(events):
    assert not OrderedBlocks(events, ["id"], ["time"]).is_split


def test_running_aggregates_match_reference_window(events, blocks):
    aggregates = {
        "total": (F.sum, F.col("value")),
        "low": (F.min, F.col("value")),
        "high": (F.max, F.col("value")),
    }
    expected_df = events.withColumns(
        {
            name: agg_fn(column).over(make_reference_window())
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    assert_same_rows(
        blocks.running(blocks.rows, **aggregates).select(expected_df.columns),
        expected_df,
    )


def test_per_key_aggregates_match_reference_window(events, blocks):
    expected_df = events.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        blocks.overall(blocks.rows, total=(F.sum, F.col("value"))).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_lead_values_match_reference_window(events, blocks):
    expected_df = events.withColumn(
        "next", F.lead("time").over(make_reference_window())
    )
    assert_same_rows(
        blocks.following(blocks.rows, "next", F.col("time")).select(
            expected_df.columns
        ),
        expected_df,
    )


@pytest.mark.parametrize("depth", [1, 400])
def test_lookback_matches_reference_window_across_multiple_blocks(
    events, blocks, depth
):
    def build_columns(window):
        return {"before": F.sum("value").over(window.rowsBetween(-depth, -1))}

    assert_same_rows(
        blocks.looking_back(depth, build_columns),
        events.withColumns(build_columns(make_reference_window())),
    )


def test_physical_plan_stays_small_with_thousands_of_blocks(spark):
    single_key_df = spark.range(100_000, numPartitions=4).withColumn("key", F.lit(1))
    with configured(spark, {"spark.sql.shuffle.partitions": "700"}):
        blocks = OrderedBlocks(single_key_df, ["key"], ["id"])
    numbered_df = blocks.running(blocks.rows, position=(F.sum, F.lit(1)))
    assert blocks.rows.select(*blocks.block_keys).distinct().count() > 2000
    assert len(get_physical_plan(numbered_df)) < 30_000
    assert numbered_df.filter(F.col("position") != F.col("id") + 1).isEmpty()


def test_salting_distributes_hot_keys(events):
    salter = KeySalter(events, ["key"])
    assert (
        max(
            collect_sorted_values(
                salter.spread(events, ["id"]).groupBy(*salter.join_keys).count(),
                "count",
            )
        )
        < ROW_COUNT / 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(events, how):
    lookup_df = make_df(
        "key STRING, label STRING",
        [("hot", "a"), ("hot", "b"), ("7", "c"), (None, "d")],
    )
    assert_same_rows(
        KeySalter(events, ["key"]).join(events, lookup_df, ["id"], how),
        events.join(lookup_df, "key", how),
    )


def test_split_hot_keys_isolates_all_hot_key_rows(events):
    hot_df, remaining_df = split_hot_keys(events, ["key"])
    assert_same_rows(hot_df, events.filter("key = 'hot' OR key IS NULL"))
    assert_same_rows(remaining_df, events.filter("key != 'hot'"))
    assert split_hot_keys(events, ["id"])[0] is None


def test_global_row_numbers_are_consecutive_across_partitions(spark, events):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_global_row_number(events, [F.desc("id")], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df, "place", "id") == [
        (row_number, ROW_COUNT - row_number) for row_number in range(1, ROW_COUNT + 1)
    ]


@pytest.mark.parametrize("limit, is_broadcast", [(1_000_000, True), (1000, False)])
def test_lookup_is_broadcast_only_within_size_threshold(spark, limit, is_broadcast):
    with configured(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        joined_df = make_constant_rate_sheets().join(
            broadcast_if_small(make_constant_rate_sheets()), "rate_date"
        )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
