"""End-to-end tests for the five pipeline stages, using a synthetic corpus with a test case for each stage."""

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import list_data_files, collect_sorted_values

BENCHMARK_ITEM = generate_text("item", 30)


def write_corpus(spark, data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(str(data_dir / "benchmark.parquet"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    languages = list(SYLLABLES)
    rows = [
        (n, generate_text(n, 120, languages[n % 4]), languages[n % 4], f"s{n % 3}")
        for n in range(60)
    ]
    rows += [
        (None, generate_text("no id", 50)),
        (60, generate_text("long", 30_000)),
        rows[5],
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, "1 2 3"),
        (200, rows[0][1]),
        (201, apply_random_edits(rows[1][1], 1, 2)),
    ]
    rows += [
        (
            300,
            f"{generate_text('leak', 80)} {apply_random_edits(BENCHMARK_ITEM, 1, 3)}",
        ),
        (400, f"{generate_text('mail', 80)}, jo [at] example [dot] com"),
    ]
    write_corpus(
        spark,
        tmp_path,
        with_conflicting_columns(documents(spark, rows), "score", "kept", "size"),
    )

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    removed_ids = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_docs = docs
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        removed_ids.append(
            collect_sorted_values(
                input_docs.select("doc_id").exceptAll(docs.select("doc_id")), "doc_id"
            )
        )
    assert removed_ids == [[100, 101, 102], [5, 200, 201], [300], []]
    assert collect_sorted_values(docs.filter("doc_id = 400"), "text") == [
        f"{generate_text('mail', 80)}, <EMAIL>"
    ]
    assert docs.filter(F.length("text") != F.col("n_chars")).isEmpty()

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = list_data_files(checkpoint_dir)
    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in mixed_rows} <= set(
        collect_sorted_values(docs, "doc_id")
    ) and {row.epoch for row in mixed_rows} == {1, 2}
    assert_extra_columns_preserved(mixed_rows)
    assert {
        path.parent.name for path in list_data_files(checkpoint_dir) - files_before
    } == {"mixing"}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, documents(spark, []))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
