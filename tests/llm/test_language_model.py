"""Tests for the Kneser-Ney model, checked against a dictionary-based implementation of the textbook formulas."""

import math
import pickle
import zlib
from collections import Counter, defaultdict

import pytest

from tallyfx.llm import hash_arrays, language_model, queries
from tallyfx.llm.corpus import CorpusReader
from tallyfx.llm.language_model import train_kneser_ney
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.comparison import collect_sorted_rows
from tests.support.conditions import configured

BEGIN, END = " begin", " end"


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, {
            order: Counter(
                ngram for text in texts for ngram in self.ngrams(text, order)
            )
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter()
            for ngram, count in self.counts[n + 1].items():
                self.counts[n][ngram[1:]] += count if ngram[1] == BEGIN else 1
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            count_of_counts, self.discounts[n] = Counter(counts.values()), [
                0,
                0.5,
                1,
                1.5,
            ]
            if all(count_of_counts[k] for k in range(1, 5)):
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                if (
                    min(
                        estimates := [
                            k
                            - (k + 1)
                            * scale
                            * count_of_counts[k + 1]
                            / count_of_counts[k]
                            for k in (1, 2, 3)
                        ]
                    )
                    > 0
                ):
                    self.discounts[n] = [0, *estimates]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def ngrams(text, order):
        tokens = [BEGIN] * (order - 1) + tokenize_words(text) + [END]
        return zip(*(tokens[offset:] for offset in range(order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * backoff_prob
        ) / self.totals[context]

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram))
            for ngram in self.ngrams(text, self.order)
        )


TRAINING_TEXTS = [generate_text(seed, 150) for seed in range(40)] + [
    None,
    "",
    "The THE the",
    "The THE the",
    "a b " * 300,
]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel(TRAINING_TEXTS, 3)
    vocabulary = [word for (word,) in model.counts[1]] + ["unseen"]
    for context in [
        (BEGIN, BEGIN),
        (BEGIN, "the"),
        ("of", "the"),
        ("unseen", "of"),
        ("unseen", "unseen"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 2**20), (2, 2**20), (3, 1500), (4, 2**13)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, shard_bytes):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", shard_bytes)
    model = train_kneser_ney(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in TRAINING_TEXTS])
        ),
        order,
    )
    texts = [
        *TRAINING_TEXTS[-8:],
        generate_text("new", 60),
        generate_text("foreign", 60, "de"),
        generate_text("long", 20_000),
        "x" * 100_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score", "scores"
    )
    scored_rows = pickle.loads(pickle.dumps(model)).score(docs).collect()
    reference = ReferenceLanguageModel(TRAINING_TEXTS, order)
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference.score(text) for text in texts]
    )
    assert [row.perplexity for row in scored_rows] == pytest.approx(
        [10 ** (-row.score / row.n_tokens) for row in scored_rows]
    )
    assert_extra_columns_preserved(scored_rows)


def test_empty_model_returns_zero_scores(spark, tmp_path):
    model = train_kneser_ney(documents(spark, []), folder=str(tmp_path / "a model"))
    scored_df = model.score(documents(spark, [(1, "two words")]))
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0.0, 0.0)]
    assert model.score(documents(spark, [])).count() == 0
    with pytest.raises(FileExistsError):
        train_kneser_ney(documents(spark, []), folder=str(tmp_path / "a model"))


def test_remote_models_score_from_executor_local_copies(spark, tmp_path, monkeypatch):
    # Treat local directories as remote, in the driver process only.
    monkeypatch.setattr(hash_arrays, "_MOUNTED_SCHEMES", ())
    text = generate_text("new", 60)
    for name, training_texts in (
        ("first", TRAINING_TEXTS[:9]),
        ("second", TRAINING_TEXTS[9:]),
    ):
        model_dir = tmp_path / name / "a model"
        model = train_kneser_ney(
            documents(spark, enumerate(training_texts)), folder=str(model_dir)
        )
        with configured(spark, {hash_arrays.MAX_SHIPPED_BYTES_KEY: "100"}):
            assert not model.words.for_lookups(spark).is_shipped
        scored_df = model.score(documents(spark, [(1, text)]))
        # Run a job to trigger the download: executors fetch the shards before their next task.
        spark.range(1).count()
        for shard in model_dir.glob("*/*.arrow"):
            shard.write_text("corrupted on purpose, now that the executor has its copy")
        assert scored_df.first().score == pytest.approx(
            ReferenceLanguageModel(training_texts, 3).score(text)
        )


def test_report_fits_model_on_training_folds_only(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        collect_sorted_rows(CorpusReader(spark, data_dir).documents(), "doc_id", "text")
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    counts = Counter(
        token for text in training_texts for token in [*tokenize_words(text), END]
    )
    reference = ReferenceLanguageModel(training_texts, 3)
    total_tokens = counts.total()
    scored_rows = queries.language_model_scores(spark, data_dir).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        token_counts = [
            counts[token] for token in [*tokenize_words(texts[row.doc_id]), END]
        ]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + len(counts) + 1))
            for count in token_counts
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total_tokens,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference.score(texts[row.doc_id]))
        )
