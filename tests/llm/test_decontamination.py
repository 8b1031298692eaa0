"""Tests for fuzzy matching of benchmark items, checked against a dynamic programming edit distance."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfx.llm import queries
from tallyfx.llm.corpus import CorpusReader
from tallyfx.llm.decontamination import (
    find_best_match_end,
    decontaminate,
    find_contamination,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for row, pattern_symbol in enumerate(pattern, 1):
        prev_costs, costs = costs, [row]
        for column, symbol in enumerate(text):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (symbol != pattern_symbol),
                )
            )
    return min(costs), costs.index(min(costs))


def folded(text):
    return re.findall(r"[^\W_]+", text.casefold())


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0.25, 2**20), (0.1, 400), (0, 2**20)]
)
def test_finds_exactly_the_matches_within_error_rate(spark, error_rate, block_bytes):
    rng = random.Random(3)
    items = [generate_text(("item", size), size) for size in (3, 8, 15, 20, 33, 80)] + [
        "x y x x y y x y x x x y"
    ]
    texts = [
        f"{generate_text(seed, seed % 7)} {apply_random_edits(items[2 + seed % 4], seed, seed % 11)} {generate_text(-seed, seed % 3)}"
        for seed in range(90)
    ]
    texts += [" ".join(rng.choices("xy", k=14)) for _ in range(30)] + [
        items[4][:70],
        items[4][70:],
        *items[:2],
    ]
    benchmark = spark.createDataFrame(enumerate(items), ITEMS_SCHEMA)
    matches = find_contamination(
        documents(spark, enumerate(texts)), benchmark, error_rate, block_bytes
    ).collect()
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(folded, items))
        if (distance := reference_edit_distance(item, folded(text))[0])
        <= error_rate * len(item)
    ]
    assert (
        sorted((row.doc_id, row.item_id, row.distance) for row in matches) == expected
    )
    for row in matches:
        matched_words = folded(texts[row.doc_id])[row.start_word : row.end_word]
        assert reference_edit_distance(folded(items[row.item_id]), matched_words) == (
            row.distance,
            len(matched_words),
        )


def test_handles_edge_case_rows(spark, as_if_large):
    item = generate_text("item", 20, "de")
    uppercase_text = "!! ".join(item.upper().split())
    long_text = f"{generate_text('long', 80_000)}\n{item}"
    rows = [
        (1, None),
        (2, ""),
        (None, uppercase_text),
        (None, "clean"),
        (3, long_text),
        (4, item),
        (4, item),
        (4, "clean"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "item_id", "distance")
    benchmark = spark.createDataFrame(
        [(None, item), (None, item), (1, None), (2, "..."), (3, "")], ITEMS_SCHEMA
    )
    matches_df = find_contamination(docs, with_conflicting_columns(benchmark))
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "start_word") == [
        (None, None, 0),
        (3, None, 80_000),
        (4, None, 0),
        (4, None, 0),
    ]
    clean_df = decontaminate(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, None),
        (2, ""),
        (4, "clean"),
    ]
    assert_extra_columns_preserved(clean_df.collect())


def test_handles_empty_inputs(spark):
    benchmark = spark.createDataFrame([(1, "an item")], ITEMS_SCHEMA)
    assert decontaminate(documents(spark, []), benchmark).count() == 0
    assert (
        decontaminate(documents(spark, [(1, "an item")]), benchmark.limit(0)).count()
        == 1
    )


def test_report_finds_all_verbatim_leaks_with_few_extra_matches(spark, data_root):
    corpus = CorpusReader(spark, str(data_root / "sf0.01"))
    texts = collect_sorted_rows(corpus.documents(), "doc_id", "text")
    items = collect_sorted_rows(corpus.benchmark(), "item_id", "text")
    verbatim = {
        (doc_id, item_id, 0)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    matches = set(
        collect_sorted_rows(
            queries.benchmark_contamination(spark, corpus.folder),
            "doc_id",
            "item_id",
            "distance",
        )
    )
    assert verbatim and verbatim <= matches and len(matches) < 1.2 * len(verbatim)
