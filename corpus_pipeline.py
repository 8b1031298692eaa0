"""Five-stage pipeline that builds a training mix from raw documents: ``spark-submit corpus_pipeline.py DATA OUTPUT``.

Each stage takes a session, the previous stage's output and the data directory. The first four preserve their input
columns, including any extra ones. Any column may be null and any table may be empty; the operators in ``tallyfx.llm``
document how they handle these cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.llm.corpus import CorpusReader
from tallyfx.llm.decontamination import decontaminate
from tallyfx.llm.language_id import train_language_identifier
from tallyfx.llm.mixing import cyclic_weights, mix_sources
from tallyfx.llm.near_duplicates import drop_near_duplicates
from tallyfx.llm.personal_data import redact_personal_data
from tallyfx.llm.queries import MAX_EPOCHS, MIX_BUDGET, SOURCE_WEIGHTS
from tallyfx.session import build_session
from tallyfx.sinks.folders import ScratchFolder, run_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled rows and drop texts that are null, ambiguous or have no letters."""
    return train_language_identifier(docs).keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingles, similarity 0.8) and keep one row with the lowest id per cluster."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontaminate(docs, CorpusReader(spark, sf_dir).benchmark())


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard source weights, numbering repeats by ``epoch``."""
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to shared storage and read back, so losing an executor recomputes at most
    part of one stage. A stage's intermediate data, including its input, is deleted once its output is written.
    """
    docs = CorpusReader(spark, sf_dir).documents()
    input_dir = ScratchFolder(spark)
    for name, stage in PIPELINE_STAGES:
        output_dir = ScratchFolder.for_run(spark)
        with input_dir, run_scope():
            docs = output_dir.save(stage(spark, docs, sf_dir), name)
        input_dir = output_dir
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the training mix as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    with run_scope():
        run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
