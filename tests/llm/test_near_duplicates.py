"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfx.llm import queries
from tallyfx.llm.corpus import CorpusReader
from tallyfx.llm.minhash import SignatureLayout
from tallyfx.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.comparison import collect_sorted_rows


def deduplicate_brute_force(rows, threshold_percent):
    """Cluster by pairwise Jaccard similarity and return sorted (doc_id, n_shingles, component_id, kept) rows."""
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        shingles[doc_id] = (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right), 1
        ):
            if 100 * (overlap := len(left & right)) >= threshold_percent * (
                len(left) + len(right) - overlap
            ):
                merged = groups[left_id] | groups[right_id]
                groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


@pytest.mark.parametrize(
    "layout",
    [SignatureLayout.for_similarity(0.85, 1e-5), SignatureLayout(4, 7, errors=2)],
)
def test_signatures_with_evenly_spread_errors_share_key_only_within_radius(
    spark, layout
):
    rng, pairs = random.Random(1), []
    for case in range(60):
        symbols = np.array(
            [
                [rng.getrandbits(layout.bits) for _ in range(layout.width)]
                for _ in range(layout.chunks)
            ]
        )
        mutated, matching_chunk = symbols.copy(), (
            rng.randrange(layout.chunks) if case % 2 else None
        )
        for chunk in range(layout.chunks):
            mutated[
                chunk,
                rng.sample(
                    range(layout.width), layout.errors + (chunk != matching_chunk)
                ),
            ] ^= 1
        packed = [
            (signature << layout.bits * np.arange(layout.width)).sum(axis=1).tolist()
            for signature in (symbols, mutated)
        ]
        pairs.append((int((symbols != mutated).sum()), *packed))
    keys = (
        F.flatten(
            F.transform(name, lambda chunk, position: layout.keys(position, chunk))
        )
        for name in "ab"
    )
    collisions_df = spark.createDataFrame(pairs, ["distance", "a", "b"]).select(
        "distance", F.arrays_overlap(*keys)
    )
    assert set(collect_sorted_rows(collisions_df)) == {
        (layout.radius, True),
        (layout.radius + 1, False),
    }


def test_layout_meets_target_miss_rate_or_raises():
    assert all(
        SignatureLayout.for_similarity(threshold, 1e-5).miss_rate(threshold) <= 1e-5
        for threshold in (0.5, 0.8, 0.85, 1.0)
    )
    with pytest.raises(ValueError, match="no signature"):
        SignatureLayout.for_similarity(0.01, 1e-5)


@pytest.mark.parametrize("block_nodes", [256, 4])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_nodes):
    base, chain, passage = (
        generate_text("base", 200),
        generate_text("chain", 150),
        generate_text("passage", 90),
    )
    texts = [apply_random_edits(base, i, 1 + i % 6) for i in range(70)]
    texts += [chain := apply_random_edits(chain, step, 2) for step in range(25)]
    texts += [f"{passage} {generate_text(i, i)}" for i in range(1, 30)]
    texts += [
        None,
        "",
        " \n",
        "",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a " * 40,
        "a " * 9,
    ]
    texts += [" ".join(map(str, range(size))) for size in (24, 21, 17)] + [
        generate_text("long", 40_000),
        generate_text("long", 38_000),
    ]
    rows = list(zip(random.Random(2).sample(range(-50, 500), len(texts)), texts))
    groups_df = near_duplicate_groups(
        documents(spark, rows), 0.85, block_nodes=block_nodes
    )
    assert collect_sorted_rows(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == deduplicate_brute_force(rows, 85)


def test_null_ids_rank_last_and_duplicate_rows_get_same_result(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    docs = documents(
        spark,
        [(None, text), (7, text), (7, text), (9, text + " more"), (None, other_text)],
    )
    groups_df = near_duplicate_groups(with_conflicting_columns(docs, "kept"))
    expected = [
        (None, None, True),
        (None, 7, False),
        (7, 7, True),
        (7, 7, True),
        (9, 7, False),
    ]
    assert collect_sorted_rows(groups_df, "doc_id", "component_id", "kept") == expected
    assert_extra_columns_preserved(groups_df.collect())


def test_drop_near_duplicates_keeps_one_row_per_group(spark, as_if_large):
    text = generate_text(1, 80)
    rows = [(3, text), (3, text), (3, text + " tie"), (1, None), (2, "")] + [
        (doc_id, text) for doc_id in range(4, 200)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (2,), (3,)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = deduplicate_brute_force(
        collect_sorted_rows(
            CorpusReader(spark, data_dir).documents(), "doc_id", "text"
        ),
        85,
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_clusters(spark, data_dir))
        == expected
    )
