"""Tests for language identification, evaluated by accuracy on held-out text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfx.llm import queries
from tallyfx.llm.corpus import CorpusReader
from tallyfx.llm.language_id import build_class_splits, train_language_identifier
from tests.llm.corpora import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_rows

LABELLED_ROWS = [
    (None, generate_text(seed, 40, lang), lang)
    for lang in SYLLABLES
    for seed in range(60)
]
UNUSABLE_TRAINING_ROWS = [(1, None, "it"), (2, "123", "pt"), (3, "no label", None)]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(
        with_conflicting_columns(
            documents(spark, LABELLED_ROWS + UNUSABLE_TRAINING_ROWS)
        ),
        sample_rows=160,
    )


def test_splits_classes_by_family_then_pairwise_within_family(identifier):
    assert identifier.families == {"germanic": ("de", "en"), "romance": ("es", "fr")}
    assert build_class_splits(identifier.families)[2:] == [
        (("de",), ("en",)),
        (("es",), ("fr",)),
    ]


def test_classifies_unseen_documents_using_full_text(spark, identifier):
    rows = [
        (doc_id, generate_text(-doc_id, 12, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(1, 40)
    ]
    rows.append(
        (0, f"{generate_text(1, 2000, 'en')} {generate_text(1, 50_000, 'es')}", "es")
    )
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions]) >= 0.98
        and predictions[-1].lang_pred == "es"
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_pairwise_voting_classifies_three_language_family(spark):
    families = {"north": "en de fr"}
    model = train_language_identifier(
        documents(spark, LABELLED_ROWS), families=families
    )
    predictions_df = model.identify(
        documents(
            spark, [(1, generate_text("new", 30, lang), lang) for lang in SYLLABLES]
        )
    )
    expected = [
        ("de", "de", "north"),
        ("en", "en", "north"),
        ("es", "es", "es"),
        ("fr", "fr", "north"),
    ]
    assert (
        collect_sorted_rows(predictions_df, "lang", "lang_pred", "family") == expected
    )


def test_training_is_invariant_to_row_order_and_duplicates(spark, identifier):
    shuffled_df = documents(
        spark, LABELLED_ROWS[::-1] + LABELLED_ROWS[:1] * 300
    ).repartition(5)
    assert (
        train_language_identifier(shuffled_df, sample_rows=160).weights
        == identifier.weights
    ).all()


def test_rejects_text_without_letters_or_in_unknown_script(spark, identifier):
    text = generate_text("kept", 30)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, "これは作り物の文章です"),
        (None, text),
        (5, text),
        (5, text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    assert (
        collect_sorted_rows(
            identifier.identify(docs).filter("doc_id < 4"), "lang_pred", "score"
        )
        == [("und", 0.0)] * 3
    )
    identified_df = identifier.keep_identified(docs)
    assert identified_df.columns == docs.columns and collect_sorted_rows(
        identified_df, "doc_id", "score"
    ) == [(None, "score"), (5, "score"), (5, "score")]
    assert_extra_columns_preserved(identified_df.collect())


def test_handles_single_language_and_empty_training_sets(spark):
    docs = documents(spark, [(1, "word"), (2, "42")])
    monolingual_model, empty_model = (
        train_language_identifier(documents(spark, rows))
        for rows in (LABELLED_ROWS[:3], [])
    )
    assert collect_sorted_rows(
        monolingual_model.identify(docs), "lang_pred", "score"
    ) == [("en", 1.0), ("und", 0.0)]
    assert (
        collect_sorted_rows(empty_model.identify(docs), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(empty_model.keep_identified(docs), "doc_id") == [(1,)]
    assert monolingual_model.identify(documents(spark, [])).count() == 0


def test_report_is_accurate_without_leaking_held_out_labels(spark, data_root, tmp_path):
    docs = CorpusReader(spark, str(data_root / "sf0.01")).documents()
    predictions = collect_sorted_rows(
        queries.identified_languages(spark, str(data_root / "sf0.01"))
    )
    labels = dict(collect_sorted_rows(docs, "doc_id", "lang"))
    held_out_ids = [doc_id for doc_id, is_held_out, *_ in predictions if is_held_out]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, is_held_out, lang, *_ in predictions
                if is_held_out
            ]
        )
        >= 0.98
    )
    relabelled_df = docs.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(F.col("lang")),
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_rows(queries.identified_languages(spark, str(tmp_path)))
        == predictions
    )
