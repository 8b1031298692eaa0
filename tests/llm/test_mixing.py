"""Tests for source mixing: capped water-filling allocation and seeded resampling."""

from collections import Counter

import pytest

from tallyfx.llm import queries
from tallyfx.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_rows


def make_corpus(spark, sizes_by_source):
    """Create one document for each word count listed under each source."""
    rows = [
        (source, num_words)
        for source, sizes in sizes_by_source.items()
        for num_words in sizes
    ]
    return documents(
        spark,
        [
            (doc_id, "w " * num_words, None, source)
            for doc_id, (source, num_words) in enumerate(rows)
        ],
    )


def weights(spark, **weights_by_source):
    return spark.createDataFrame(
        [(source, float(weight)) for source, weight in weights_by_source.items()],
        "source STRING, weight DOUBLE",
    )


def assert_near_targets(rows, max_epochs):
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.repeats for row in source_rows) <= min(
            max_epochs, min(row.repeats for row in source_rows) + 1
        )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = make_corpus(
        spark,
        {
            "a": [10] * 10,
            "b": [10] * 30,
            "c": [7, 13] * 30,
            "d": [10] * 100,
            "unlisted": [0, 0],
        },
    )
    rows = plan_mix(
        docs, weights(spark, a=10, b=2, c=1, d=2), budget=1.5, max_epochs=2
    ).collect()
    # With a 3000-word budget, source a is capped immediately, and b only after receiving its share of a's excess.
    expected = {"a": 200, "b": 600, "c": 2200 / 3, "d": 4400 / 3, "unlisted": 0}
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert_near_targets(rows, 2)


def test_oversized_budget_fills_every_weighted_source_to_cap(spark):
    plan_df = plan_mix(
        make_corpus(spark, {"a": [3], "b": [5], "c": [4]}),
        weights(spark, a=1, b=9, c=0),
        10,
        max_epochs=3,
    )
    assert collect_sorted_rows(plan_df, "source", "target", "taken") == [
        ("a", 9, 9),
        ("b", 15, 15),
        ("c", 0, 0),
    ]


def test_sampling_depends_on_seed_but_not_partitioning(spark, as_if_large):
    docs = make_corpus(spark, {"hot": list(range(1, 400)), "cold": [5] * 20})
    weights_df = weights(spark, hot=1, cold=0.001)
    baseline, repartitioned, reseeded = (
        sorted(plan_mix(df, weights_df, 0.4, seed=seed).collect())
        for df, seed in ((docs, 1), (docs.repartition(5), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded
    assert_near_targets(baseline, 1)


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus(spark, {"é": [1], "b": [1], None: [1], "B": [1], "": [1]})
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None, None, "a"),
        (None, "x y", None, None),
        (2, "x", None, ""),
        (2, "x", None, ""),
        (3, "w " * 10**5, None, "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "size", "repeats", "epoch")
    mixed = mix_sources(docs, cyclic_weights(docs, [1]), budget=2).collect()
    expected = {
        (doc_id, epoch): 1 + (doc_id == 2)
        for doc_id in (1, None, 2, 3)
        for epoch in (1, 2)
    }
    assert Counter((row.doc_id, row.epoch) for row in mixed) == expected
    assert {(row.size, row.repeats) for row in mixed} == {("size", "repeats")}
    assert_extra_columns_preserved(mixed)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, cyclic_weights(docs, [1])).count() == 0


def test_report_allocates_entire_budget(spark, data_root):
    rows = queries.source_mix(spark, str(data_root / "sf0.01")).collect()
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert_near_targets(rows, 2)
