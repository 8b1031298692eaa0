"""Tests for SpotSigs against a reference implementation that represents chains as word tuples."""

import re
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tallyfx.llm.spotsigs import SpotSigs, likeness
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import get_physical_plan, collect_sorted_rows


def extract_spot_signatures(text, settings):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    stopwords = {*settings.anchors, *settings.fillers}

    def build_chain(anchor, next_words):
        return (
            anchor,
            *next_words[settings.spot_distance - 1 :: settings.spot_distance][
                : settings.chain_length
            ],
        )

    spots = {
        position: build_chain(word, content_words)
        for position, word in enumerate(words)
        if word in settings.anchors
        and (
            content_words := [
                token for token in words[position:][:60] if token not in stopwords
            ]
        )
    }
    chains = set(spots.values())
    max_gap = max(end - start - 1 for start, end in pairwise([-1, *spots, len(words)]))
    if 30 * len(chains) < len(words) or (
        max_gap >= 20 and max_gap > settings.max_frame_share * len(words)
    ):
        chains |= {
            build_chain(word, words[position + 1 :])
            for position, word in enumerate(words)
        }
    return chains or {text or ""}


def jaccard(left, right):
    return len(left & right) / len(left | right)


BASE_TEXT = generate_text("base", 150)
TEXTS = [apply_random_edits(BASE_TEXT, i, i) for i in range(25)] + [
    BASE_TEXT[: 20 * size] for size in range(25, 40)
]
TEXTS += [
    BASE_TEXT,
    None,
    "",
    "?!",
    "no anchors here at all",
    "the the of",
    "Der Hund. DIE Katze",
    generate_text(1, 90, "fr"),
]


@pytest.mark.parametrize(
    "settings", [SpotSigs(), SpotSigs(chain_length=3, spot_distance=2, threshold=0.5)]
)
def test_similarity_and_pruned_matching_agree_with_reference(spark, settings):
    pairs = [
        (left or "", right or "")
        for left in TEXTS
        for right in (BASE_TEXT, "", "no anchors here today")
    ]
    signatures_df = spark.createDataFrame(pairs, ["a", "b"]).select(
        *(settings.signatures(F.col(name)).alias(name) for name in "ab")
    )
    result_df = signatures_df.select(
        F.size("a"),
        likeness(F.col("a"), F.col("b")),
        settings.matches(F.col("a"), F.col("b")),
    )
    signature_pairs = [
        (
            extract_spot_signatures(left, settings),
            extract_spot_signatures(right, settings),
        )
        for left, right in pairs
    ]
    expected = [
        (len(left), jaccard(left, right), jaccard(left, right) >= settings.threshold)
        for left, right in signature_pairs
    ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_fingerprint_ignores_page_boilerplate(spark):
    article = "The council said a new bridge will open in spring next year."
    docs = documents(
        spark,
        [
            (1, article),
            (2, f"Home | News | Login\n{article.upper()}\nContact | Imprint"),
        ],
    )
    assert SpotSigs().fingerprint(docs).select("fingerprint").distinct().count() == 1


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


def compute_similarities(spark, pairs, settings):
    signature_cols = (settings.signatures(F.col(name)) for name in "ab")
    return [
        similarity
        for (similarity,) in spark.createDataFrame(pairs, ["a", "b"])
        .select(likeness(*signature_cols))
        .collect()
    ]


def test_different_lists_with_shared_line_have_low_similarity(spark):
    shared_line = "Released under the GNU General Public License."
    prefixes = ("bolt", "seed")
    single_footer_pair = [
        f"{make_numbered_words(prefix, 100)} {shared_line}" for prefix in prefixes
    ]
    repeated_footer_pair = [
        " ".join(
            f"{make_numbered_words(f'{prefix}{page}x', 15)} {shared_line}"
            for page in range(9)
        )
        for prefix in prefixes
    ]
    assert (
        max(
            compute_similarities(
                spark, [single_footer_pair, repeated_footer_pair], SpotSigs()
            )
        )
        < 0.1
    )


def test_list_is_partially_similar_to_copy_ending_in_prose(spark):
    pairs = [
        (
            make_numbered_words("bolt", 2 * half_size),
            f"{make_numbered_words('bolt', half_size)} {generate_text(half_size, half_size)}",
        )
        for half_size in (25, 400)
    ]
    assert all(
        0.25 < similarity < 0.4
        for similarity in compute_similarities(spark, pairs, SpotSigs())
    )


def test_ignores_long_menus_up_to_max_frame_share(spark):
    pairs = [
        (BASE_TEXT, f"{make_numbered_words('menu', count)} {BASE_TEXT}")
        for count in (60, 200)
    ]
    assert [
        similarity == 1 for similarity in compute_similarities(spark, pairs, SpotSigs())
    ] == [True, False]
    assert compute_similarities(spark, pairs, SpotSigs(max_frame_share=1)) == [1, 1]


@pytest.mark.parametrize("threshold", [0.8, 0.45])
def test_pruned_index_finds_all_matches(spark, threshold):
    settings = SpotSigs(threshold=threshold)
    members_df, edges_df = settings.match_all(
        with_conflicting_columns(documents(spark, enumerate(TEXTS)))
    )
    class_by_doc_id = dict(members_df.collect())
    signatures = [extract_spot_signatures(text, settings) for text in TEXTS]
    expected = {
        frozenset((class_by_doc_id[left_id], class_by_doc_id[right_id])): jaccard(
            signatures[left_id], signatures[right_id]
        )
        for left_id, right_id in combinations(range(len(TEXTS)), 2)
        if threshold <= jaccard(signatures[left_id], signatures[right_id]) < 1
    }
    edges = edges_df.collect()
    assert (
        len(edges) == len(expected)
        and {frozenset(edge[:2]): edge.likeness for edge in edges} == expected
    )
    assert len(set(class_by_doc_id.values())) == len(set(map(frozenset, signatures)))


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffle(spark, tmp_path):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, None),
        (None, ""),
        (2, long_text),
        (2, long_text),
        (3, long_text + " the very end"),
    ]
    with_conflicting_columns(documents(spark, rows), "signatures").write.parquet(
        str(tmp_path / "docs")
    )
    fingerprinted_df = SpotSigs().fingerprint(
        spark.read.parquet(str(tmp_path / "docs"))
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(fingerprinted_df))
    assert collect_sorted_rows(
        fingerprinted_df.groupBy("fingerprint").count(), "count"
    ) == [(1,), (2,), (2,)]
    assert_extra_columns_preserved(fingerprinted_df.drop("signatures").collect())


def test_empty_input_returns_no_rows(spark):
    assert [df.count() for df in SpotSigs().match_all(documents(spark, []))] == [0, 0]
