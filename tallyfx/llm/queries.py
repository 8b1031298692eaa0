"""Predefined corpus reports. Each takes a Spark session and the corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.llm.corpus import CorpusReader
from tallyfx.llm.decontamination import find_contamination
from tallyfx.llm.language_id import train_language_identifier
from tallyfx.llm.language_model import train_kneser_ney
from tallyfx.llm.licenses import scan_licenses
from tallyfx.llm.mixing import cyclic_weights, plan_mix
from tallyfx.llm.near_duplicates import near_duplicate_groups
from tallyfx.llm.personal_data import PII_KINDS, find_personal_data
from tallyfx.llm.repeats import remove_repeats

# Default data mix: weights assigned cyclically to the sources, size relative to the corpus, and maximum epochs.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license statement in each document, with its differences from the standard wording."""
    return scan_licenses(CorpusReader(spark, data_dir).documents())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by exact substring deduplication with a 100-byte minimum."""
    return remove_repeats(
        CorpusReader(spark, data_dir).documents(), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all its spans, obfuscated or not."""
    spans = F.col("personal_data")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return find_personal_data(CorpusReader(spark, data_dir).documents()).select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (F.size(spans) - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the default data mix takes from each document."""
    docs = CorpusReader(spark, data_dir).documents()
    mix_plan = plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.85."""
    groups = near_duplicate_groups(
        CorpusReader(spark, data_dir).documents(), similarity=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on six sevenths of the corpus."""
    docs = (
        CorpusReader(spark, data_dir)
        .documents()
        .withColumn("held_out", _is_held_out(7))
    )
    model = train_kneser_ney(docs.filter("NOT held_out"), order=3)
    scored = model.score(docs).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = (
        CorpusReader(spark, data_dir)
        .documents()
        .withColumn("held_out", _is_held_out(4))
    )
    predictions = train_language_identifier(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with up to a quarter of the item's words changed."""
    corpus = CorpusReader(spark, data_dir)
    return find_contamination(corpus.documents(), corpus.benchmark())


def _is_held_out(n_folds: int) -> Column:
    """Flag one fold as held out, using a checksum of ``doc_id``. Documents with a null id are also held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 2, F.lit(True)
    )
