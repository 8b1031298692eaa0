"""Shingle sets, b-bit MinHash signatures, and signature chunking for a multi-index Hamming join.

Signatures follow Li and König, "b-Bit Minwise Hashing" (2010). The index follows Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012), using b-bit symbols instead of single bits.
"""

from fractions import Fraction
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfx.llm.arrays import (
    lengths_to_offsets,
    mix64,
    is_run_start,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from tallyfx.llm.words import iter_text_chunks, hash_ngrams, tokenize_on_whitespace

_MAX_SYMBOLS = 128


class SignatureLayout(NamedTuple):
    """A layout of ``chunks`` integers of ``width`` symbols each. The index allows ``errors`` mismatches per chunk."""

    chunks: int
    width: int
    errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float, errors: int = 1
    ) -> Self:
        """Return the layout with the widest chunks whose miss rate at this similarity is at most ``max_miss_rate``."""
        for width in range(8, errors, -1):
            for chunks in range(1, _MAX_SYMBOLS // width + 1):
                if (layout := cls(chunks, width, errors)).miss_rate(
                    similarity
                ) <= max_miss_rate:
                    return layout
        raise ValueError(
            f"no signature of up to {_MAX_SYMBOLS} symbols serves a similarity of {similarity}"
        )

    @property
    def bits(self) -> int:
        """The number of bits retained from each MinHash value."""
        return 63 // self.width

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which the pigeonhole principle guarantees a shared index key."""
        return self.chunks * (self.errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have a signature distance above the radius."""
        n_symbols = self.chunks * self.width
        missed_distances = range(self.radius + 1, n_symbols + 1)
        return sum(
            comb(n_symbols, k) * (1 - similarity) ** k * similarity ** (n_symbols - k)
            for k in missed_distances
        )

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's signature as a row of chunks. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        values = (np.concatenate(sets) >> 32).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            mix64(np.arange(1, self.chunks * self.width + 1)).astype(np.uint32) | 1
        )
        minhashes = np.zeros((len(sets), len(multipliers)), np.uint32)
        minhashes[sizes > 0] = np.column_stack(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        )
        symbols = (
            (mix64(minhashes) >> (64 - self.bits))
            .astype(np.int64)
            .reshape(len(sets), self.chunks, self.width)
        )
        return (symbols << self.bits * np.arange(self.width)).sum(axis=2)

    def symbols(self, signatures: np.ndarray) -> np.ndarray:
        """Unpack each row of chunks into a row of symbols."""
        shifted = signatures[:, :, None] >> self.bits * np.arange(self.width)
        return (
            (shifted & (2**self.bits - 1)).astype(np.int32).reshape(len(signatures), -1)
        )

    def keys(self, position: Column, chunk: Column) -> Column:
        """Return a chunk's index keys, one for each way of masking out ``errors`` symbols."""
        mask_combinations = combinations(
            [(2**self.bits - 1) << self.bits * symbol for symbol in range(self.width)],
            self.errors,
        )
        masks = [
            F.lit(~sum(symbol_masks)).cast("long") for symbol_masks in mask_combinations
        ]
        return F.array(
            *(F.xxhash64(position, mask, chunk.bitwiseAND(mask)) for mask in masks)
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than ``shingle_size`` words produces one shingle, or an empty set if it has no words.
    """
    sets = []
    for chunk in iter_text_chunks(texts):
        words = tokenize_on_whitespace(chunk)
        shingles = mix64(hash_ngrams(words.hashes, shingle_size))
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_size:
                doc_shingles = np.sort(shingles[start : end - shingle_size + 1])
                sets.append(doc_shingles[is_run_start(doc_shingles)])
            else:
                sets.append(
                    mix64(hash_ngrams(words.hashes[start:end], max(end - start, 1)))
                )
    return sets


def meets_jaccard_threshold[Number: (np.ndarray, Column)](
    overlap: Number, total_size: Number, threshold: Fraction
) -> Number:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def cluster_similar_sets(
    sets: list[np.ndarray], symbols: np.ndarray, radius: int, threshold: Fraction
) -> np.ndarray:
    """Label each non-empty set with the lowest index in its connected component.

    Two sets are linked if their signatures are within the radius and their exact Jaccard similarity meets the
    threshold. Pairs are skipped if they are already connected or have too few shingles that occur in multiple sets.
    """
    sizes = np.array([len(doc_shingles) for doc_shingles in sets])
    shingles = np.concatenate(sets)
    order = stable_argsort(shingles)
    _, doc_frequencies = find_runs(shingles[order])
    shingle_ids = np.empty_like(order)
    shingle_ids[order] = np.repeat(np.arange(len(doc_frequencies)), doc_frequencies)
    is_shared = doc_frequencies[shingle_ids] > 1
    n_shared = np.add.reduceat(
        is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    shingle_ids = shingle_ids[is_shared]
    offsets = lengths_to_offsets(n_shared)

    labels = np.arange(len(sets))
    marked_by = np.full(len(doc_frequencies), -1)
    eligible = np.flatnonzero(
        meets_jaccard_threshold(n_shared, sizes + n_shared, threshold)
    )
    for rank, i in enumerate(eligible[:-1], 1):
        candidates = eligible[rank:][labels[eligible[rank:]] != labels[i]]
        candidates = candidates[
            meets_jaccard_threshold(
                np.minimum(n_shared[i], n_shared[candidates]),
                sizes[i] + sizes[candidates],
                threshold,
            )
        ]
        candidates = candidates[
            np.count_nonzero(symbols[candidates] != symbols[i], axis=1) <= radius
        ]
        if len(candidates):
            marked_by[shingle_ids[offsets[i] : offsets[i + 1]]] = i
            in_intersection = (
                marked_by[
                    shingle_ids[
                        concat_ranges(offsets[candidates], n_shared[candidates])
                    ]
                ]
                == i
            )
            overlaps = np.add.reduceat(
                in_intersection,
                lengths_to_offsets(n_shared[candidates])[:-1],
                dtype=np.int64,
            )
            labels_to_merge = labels[
                [
                    i,
                    *candidates[
                        meets_jaccard_threshold(
                            overlaps, sizes[i] + sizes[candidates], threshold
                        )
                    ],
                ]
            ]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
