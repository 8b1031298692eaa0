"""A persisted inverted index over posting descriptions."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.dates import is_in_dates
from tallyfx.functions.text import words_of
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import DEFAULT_BUCKETS, PartitionLayout, by_hash, by_month


class InvertedIndex:
    """An index with one row per occurrence of a lowercased word, bucketed and sorted by word.

    A search lists only the buckets containing its terms, and Parquet statistics skip the other words in them. Each
    bucket is partitioned by month, so reindexing a day does not rewrite other months.
    """

    def __init__(self, lake: Lake, num_buckets: int = DEFAULT_BUCKETS):
        schema = "word STRING, txn_id BIGINT, account_id BIGINT, txn_date DATE"
        self._buckets = num_buckets
        self._by_word = by_hash("word", num_buckets)
        self._by_month = by_month("txn_date")
        layout = PartitionLayout({**self._by_word.columns, **self._by_month.columns})
        self.table = lake.table("word_index", schema, layout, sort_by=("word",))

    def build(self, postings: DataFrame) -> None:
        """Rebuild the index from the full description of every posting."""
        self.table.overwrite(_explode_words(postings))

    def replace_days(self, postings: DataFrame, days: Collection[date]) -> None:
        """Replace the index entries for the given dates, leaving all other dates unchanged."""
        month_partitions = self._by_month.folders_of_days(days)
        is_replaced = is_in_dates("txn_date", days)
        partitions = [
            f"bucket={bucket}/{month}"
            for bucket in range(self._buckets)
            for month in month_partitions
        ]
        self.table.update(
            partitions,
            lambda existing: existing.filter(~is_replaced),
            _explode_words(postings.filter(is_replaced)),
        )

    def search(self, searches: Sequence[str]) -> DataFrame:
        """Return the postings that contain all terms of each search, with the total number of term occurrences."""
        search_texts = self.table.spark.tvf.explode(
            F.lit(sorted(set(searches))).cast("array<string>")
        ).toDF("search_text")
        words = F.array_distinct(F.transform(words_of("search_text"), F.lower))
        terms = search_texts.select(
            "search_text", F.size(words).alias("wanted"), F.explode(words).alias("word")
        )
        search_words = [row.word for row in terms.collect()]
        buckets = replace(self.table, layout=self._by_word).partitions_of(terms)
        return (
            self.table.read(buckets)
            .filter(F.col("word").isin(search_words))
            # Safe to broadcast: the search terms come from the caller and don't grow with the data.
            .join(F.broadcast(terms), "word")
            .groupBy("search_text", "txn_id", "account_id", "txn_date", "wanted")
            .agg(
                F.count("*").cast("int").alias("hit_count"),
                F.count_distinct("word").alias("found"),
            )
            .filter(F.col("found") == F.col("wanted"))
            .drop("found", "wanted")
        )


def _explode_words(postings: DataFrame) -> DataFrame:
    return postings.withColumn("word", F.explode(words_of("details"))).withColumn(
        "word", F.lower("word")
    )
