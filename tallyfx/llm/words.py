"""Vectorized tokenization and word hashing for batches of texts, with no per-word Python loop."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfx.llm.arrays import (
    ODD,
    lengths_to_offsets,
    hash_spans,
    chunk_slices,
    find_true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough that the arrays built from one chunk fit in the CPU cache.
CHUNK_BYTES = 2**18


class WordHashes(NamedTuple):
    """64-bit word hashes for a batch of texts. Text ``i`` maps to ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes`` bytes. Texts must be non-null and are never split."""
    return (
        texts[chunk]
        for chunk in chunk_slices(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)
    )


def tokenize_on_whitespace(texts: pa.Array) -> WordHashes:
    """Hash each match of ``WORD_PATTERN`` in non-null texts, lowercasing ASCII letters only."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join(encoded).lower(), np.uint8)
    starts, lengths = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    return WordHashes(
        hash_spans(data, starts, lengths),
        np.searchsorted(starts, _joined_text_offsets(encoded)),
    )


def tokenize_casefolded(texts: pa.Array) -> WordHashes:
    """Case-fold non-null texts and hash each run of letters, marks and digits."""
    code_points, offsets = casefold_code_points(texts)
    starts, lengths = find_true_runs(in_categories("LMN")[code_points])
    return WordHashes(
        hash_spans(code_points.view(np.uint8), 4 * starts, 4 * lengths),
        np.searchsorted(starts, offsets),
    )


def casefold_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the case-folded texts, each followed by a space, and the text offsets."""
    folded = [text.casefold() for text in texts.to_pylist()]
    return np.frombuffer(
        " ".join([*folded, ""]).encode("utf-32-le"), np.uint32
    ), _joined_text_offsets(folded)


@cache
def in_categories(initials: str) -> np.ndarray:
    """Return a boolean mask of the code points whose Unicode category starts with one of ``initials``."""
    return np.isin(_category_initials(), list(initials.encode()))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every full n-gram in a sequence of word hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= ODD
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes


@cache
def _category_initials() -> np.ndarray:
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    return np.frombuffer(categories[::2].encode(), np.uint8)


def _joined_text_offsets(texts: Sequence[str | bytes]) -> np.ndarray:
    return lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
