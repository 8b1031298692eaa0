"""Tests for repeated-passage removal against a brute-force sliding-window reference."""

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfx.llm import bwt, queries
from tallyfx.llm.corpus import CorpusReader
from tallyfx.llm.repeats import remove_repeats
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_rows


def remove_repeats_brute_force(rows, window_size):
    """Map each document ID to its removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], remaining_bytes
    return results


def index_results_by_doc_id(rows):
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    }


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=80), st.integers(1, 24))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(text, limit):
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array = bwt.build_suffix_array(data, limit)
    suffixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert bwt.build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize(("length", "max_copies"), [(100, 256), (30, 4), (3, 64)])
def test_removal_matches_brute_force_regardless_of_partitioning(
    spark, length, max_copies
):
    base = generate_text("base", 120, "fr")
    passage = generate_text("passage", 40, "de")
    line = generate_text("line", 9)
    rows = [(i, apply_random_edits(base, i, i % 4)) for i in range(40, 10, -1)]
    rows += [
        (
            100 + i,
            f"{generate_text(i, 15)} {passage} {generate_text(-i, 3)}\n{line}\n{i}",
        )
        for i in range(25)
    ]
    rows += [
        (-5, "a" * 700),
        (1, "abc" * 200),
        (2, None),
        (3, ""),
        (4, "é" * 50),
        (5, "é" * 50),
        (6, "x" * 99),
    ]
    rows += [(10, f"{generate_text('refrain', 8)}\n" * 5)]
    rows += [
        (7, passage[:60]),
        (8, passage[60:130]),
        (None, base + passage),
        (9, base[:300]),
        (9, base[:300]),
    ]
    result_rows = remove_repeats(
        with_conflicting_columns(documents(spark, rows), "kept"), length, max_copies
    ).collect()
    assert len(result_rows) == len(rows)
    assert index_results_by_doc_id(result_rows) == remove_repeats_brute_force(
        rows, length
    )
    assert all(
        row.n_bytes == len((row.text or "").encode()) == row.n_removed + len(row.kept)
        for row in result_rows
    )
    assert_extra_columns_preserved(result_rows)


def test_finds_repeats_across_slice_boundaries_in_long_text(spark):
    long_text = generate_text("long", 60_000)
    rows = [
        (1, long_text + long_text[131_000:131_200]),
        (2, long_text[262_000:262_300] + long_text[-150:]),
    ]
    assert index_results_by_doc_id(
        remove_repeats(documents(spark, rows)).collect()
    ) == remove_repeats_brute_force(rows, 100)


def test_texts_with_same_id_keep_shared_passage_exactly_once(spark):
    passage = generate_text("tie", 50)
    result_df = remove_repeats(
        documents(spark, [(1, f"1{passage}"), (1, f"2{passage}")])
    )
    assert collect_sorted_rows(result_df, "n_removed") == [(0,), (len(passage),)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = remove_repeats_brute_force(
        collect_sorted_rows(
            CorpusReader(spark, data_dir).documents(), "doc_id", "text"
        ),
        100,
    )
    digests = [
        (doc_id, len(spans), hashlib.sha256(remaining_bytes).hexdigest())
        for doc_id, (spans, remaining_bytes) in expected.items()
    ]
    assert (
        collect_sorted_rows(
            queries.repeated_passages(spark, data_dir),
            "doc_id",
            "n_spans",
            "kept_sha256",
        )
        == digests
    )
