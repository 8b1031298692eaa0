"""Data quality checks for delivered ledger CSV files, loaded as one row per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfx.operators.skew import OrderedBlocks, salted_join
from tallyfx.sinks.folders import materialize
from tallyfx.sources.ledger_csv import HEADER, is_record, parse_lines


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's header validity, line counts and date range, and which file it duplicates, if any.

    Files are compared by line count and a 128-bit fingerprint. The fingerprint XORs the hashes of (position, text)
    pairs, which is order-independent, so even a large file never has to be sorted or collected into one task.
    """
    line_text = F.col("line_text")
    file_stats = materialize(
        parse_lines(lines, "line_text")
        .groupBy("file_name")
        .agg(
            F.bool_or((F.col("line_no") == 1) & (line_text == HEADER)).alias(
                "header_ok"
            ),
            F.count("*").alias("line_count"),
            F.count_if(is_record(line_text)).alias("record_count"),
            F.count_if(is_record(line_text) & F.col("corrupt_line").isNotNull()).alias(
                "corrupt_count"
            ),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            _fingerprint(F.col("line_no")),
            ((F.min("line_no") != 1) | (F.max("line_no") != F.count("*"))).alias(
                "has_gaps"
            ),
        )
    )
    file_stats = _refingerprint_files_with_gaps(file_stats, lines).drop("has_gaps")
    originals = file_stats.groupBy("fingerprint").agg(
        F.min("file_name").alias("original")
    )
    with_originals = salted_join(file_stats, originals, ["fingerprint"], ["file_name"])
    return with_originals.withColumn("copy_of", F.nullif("original", "file_name")).drop(
        "fingerprint", "original"
    )


def _refingerprint_files_with_gaps(
    file_stats: DataFrame, lines: DataFrame
) -> DataFrame:
    """Renumber lines and recompute fingerprints only for files with gaps, where ``line_no`` is not the position."""
    files_with_gaps = file_stats.filter("has_gaps")
    if files_with_gaps.isEmpty():
        return file_stats
    affected_lines = salted_join(
        lines,
        files_with_gaps.select("file_name"),
        ["file_name"],
        ["line_no"],
        "left_semi",
    )
    blocks = OrderedBlocks(affected_lines, ["file_name"], ["line_no"])
    renumbered_lines = blocks.running(blocks.rows, position=(F.sum, F.lit(1)))
    fingerprints = renumbered_lines.groupBy("file_name").agg(
        _fingerprint(F.col("position"))
    )
    updated_stats = files_with_gaps.drop("fingerprint").join(fingerprints, "file_name")
    return materialize(file_stats.filter(~F.col("has_gaps")).unionByName(updated_stats))


def _fingerprint(position: Column) -> Column:
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), position.cast("bigint"), "line_text"))
        for seed in (1, 2)
    )
    return F.array(F.count("*"), *hashes).alias("fingerprint")
