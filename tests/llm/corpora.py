"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "place",
    "tie",
    "key",
    "draw",
    "part",
    "first",
    "data",
    "node",
    "prediction",
    "_salt",
    "a.b",
)

# Syllables for four synthetic languages, two per language family.
SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or ing ly wh ou",
    "de": "en er ch ein ung sch ie ge keit ver ü ä st an in be",
    "fr": "é è on le ment ou ai que eau re tion en eux oi ç an",
    "es": "ción as os que ado ra es ñ ue do ta ar en ll í co",
}
COMMON_WORDS = {
    "en": "the of and a is",
    "de": "der die und das ist",
    "fr": "le la de et les",
    "es": "el de y los una",
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate deterministic text that mixes synthetic words with the language's common words."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    common_words = COMMON_WORDS[lang].split()
    return " ".join(
        (
            rng.choice(common_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(40)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or None) for row in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that test for name collisions, each holding its own name as a literal."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_extra_columns_preserved(rows: list) -> None:
    """Assert that the collected rows retain the default columns added by ``with_conflicting_columns``."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
