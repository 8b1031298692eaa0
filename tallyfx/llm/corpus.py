"""Corpus table readers, document keys, and helpers for joining results to rows with arbitrary schemas."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["place", "tie"]
"""Composite key used to identify and sort documents. See ``doc_key_exprs``."""

_NULL_ID_SORT_KEY = 2**63 - 1


@dataclass(frozen=True)
class CorpusReader:
    """Reads the tables of a data folder, each a Parquet file or folder named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read one row per document: doc_id, text, lang, source and n_chars."""
        return self._read("documents")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that training data must not contain: item_id and text."""
        return self._read("benchmark")

    def conversations(self) -> DataFrame:
        """Read one row per conversation turn: conv_id, turn, role and text."""
        return self._read("conversations")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def doc_key_exprs() -> dict[str, Column]:
    """Return the key expressions: ``doc_id`` (nulls last), then a text hash. Rows with equal keys are duplicates."""
    return {
        "place": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_KEY)),
        "tie": F.xxhash64("text"),
    }


def doc_id_from_sort_key(sort_key: Column) -> Column:
    """Convert a sort key back to its nullable ``doc_id``."""
    return F.nullif(sort_key, F.lit(_NULL_ID_SORT_KEY))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate deterministically by document key. Texts are shuffled only if there are duplicate ids."""
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return unwrap_rows(
        wrap_rows(docs, **doc_key_exprs()).groupBy(*DOC_KEY_COLUMNS).agg(canonical_row)
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the key columns and sanitized, non-null ``text`` of each distinct document."""
    deduplicated_df = deduplicate_documents(docs.select("doc_id", "text"))
    return deduplicated_df.withColumns(doc_key_exprs()).select(
        *DOC_KEY_COLUMNS, sanitize_text().alias("text")
    )


def wrap_rows(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that helper columns can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_columns.items()),
    )


def unwrap_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing any columns with the same names."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    original_columns = (F.col("row")[name].alias(name) for name in names)
    # Use a separate projection so that references to helper columns can't resolve to the caller's columns.
    computed_df = df.select(
        "row",
        *(column.alias(f"result_{name}") for name, column in result_columns.items()),
    )
    return computed_df.select(
        *original_columns,
        *(F.col(f"result_{name}").alias(name) for name in result_columns),
    )
