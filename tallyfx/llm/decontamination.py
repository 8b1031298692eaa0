"""Detect benchmark contamination in documents using approximate string matching.

An item allowed ``k`` edits is split into ``k + 1`` pieces, so by the pigeonhole principle every match contains at least
one exact piece. Pieces are looked up by hash at every word of every document. Around each hit, the bit-parallel
algorithm of Myers (1999) computes the exact edit distance. Edits are counted in words (case-insensitive runs of
letters, marks and digits), so punctuation and whitespace are ignored. Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.llm.arrays import concat_ranges, stable_argsort
from tallyfx.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from tallyfx.llm.tasks import map_texts
from tallyfx.llm.words import WordHashes, tokenize_casefolded, hash_ngrams
from tallyfx.operators.skew import broadcast_if_small
from tallyfx.sinks.folders import materialize

_MATCH_TYPE = pa.struct(
    {
        name: pa.int64()
        for name in ("item_id", "item_words", "distance", "start_word", "end_word")
    }
)
_FILTER_SLOTS_PER_PIECE = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.25,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return one row per matching (document, item) pair, allowing up to ``error_rate`` edits per item word.

    Columns: ``doc_id``, ``item_id``, ``item_words``, the minimum ``distance``, and ``start_word`` and ``end_word`` of
    the first span with that distance. The benchmark is broadcast in blocks of about ``block_bytes``, with one scan of
    the documents per block.

    Documents and items whose text is null or has no words never match. There is no minimum item length, so exclude
    items short enough to match by chance. Items are deduplicated, duplicate documents produce duplicate rows, and null
    ids are preserved.
    """
    return _matches(docs.select("doc_id", "text"), benchmark, error_rate, block_bytes)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.25,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    keyed_df = docs.select("doc_id", "text").withColumns(doc_key_exprs())
    matched_df = materialize(
        _matches(keyed_df, benchmark, error_rate, block_bytes)
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return unwrap_rows(
        wrap_rows(docs, **doc_key_exprs()).join(
            broadcast_if_small(matched_df), DOC_KEY_COLUMNS, "left_anti"
        )
    )


def find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of a non-empty pattern within the text.

    Notation follows the literature: bit ``i`` of ``vp`` / ``vn`` marks a +1 / -1 vertical delta at row ``i`` of the
    current distance matrix column. ``hp`` / ``hn`` mark horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    row_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn, distance = row_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & row_mask
        vn = hp << 1 & d0 & row_mask
        if distance < best[0]:
            best = distance, end
            if not distance:
                break
    return best


def _matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float, block_bytes: int
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = (
        items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _PieceIndex(block_items, error_rate)
        )
        matches = map_texts(
            docs,
            lambda texts: broadcast_index.value.search(texts),
            pa.list_(_MATCH_TYPE),
        )
        return docs.select("*", F.inline(matches)).drop("text")

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


class _PieceIndex:
    """Tokenized benchmark items and their sorted piece hashes, with a prefilter that rejects most lookups."""

    def __init__(self, items: pa.Table, error_rate: float):
        self._ids = items["item_id"].to_pylist()
        self._words = tokenize_casefolded(items["text"].combine_chunks())
        self._sizes = np.diff(self._words.bounds)
        self._budgets = (self._sizes * error_rate + 1e-9).astype(np.int64)
        piece_counts = np.where(self._sizes > 0, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        offsets, ends = (
            idx * self._sizes[item_idx] // piece_counts[item_idx]
            for idx in (piece_idx, piece_idx + 1)
        )
        self._lengths = np.unique(ends - offsets).tolist()
        hashes = np.empty(len(item_idx), np.uint64)
        starts = self._words.bounds[item_idx] + offsets
        for length in self._lengths:
            length_mask = ends - offsets == length
            hashes[length_mask] = hash_ngrams(self._words.hashes, length)[
                starts[length_mask]
            ]
        order = stable_argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx[order]
        self._offsets = offsets[order]
        self._shift = 63 - (_FILTER_SLOTS_PER_PIECE * len(hashes)).bit_length()
        self._filter = np.zeros(2 ** (64 - self._shift), bool)
        self._filter[hashes >> self._shift] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, return the best match of every item it contains."""
        words = tokenize_casefolded(texts)
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, item, start, end in self._windows(words):
            pattern = self._words.hashes[
                slice(*self._words.bounds[item : item + 2])
            ].tolist()
            window = words.hashes[start:end].tolist()
            distance, match_end = find_best_match_end(pattern, window)
            if distance <= self._budgets[item] and (
                item not in best[text_idx] or distance < best[text_idx][item][2]
            ):
                _, length = find_best_match_end(pattern[::-1], window[:match_end][::-1])
                match_end += start - words.bounds[text_idx]
                best[text_idx][item] = (
                    self._ids[item],
                    len(pattern),
                    distance,
                    match_end - length,
                    match_end,
                )
        return pa.array(
            [list(matches.values()) for matches in best], pa.list_(_MATCH_TYPE)
        )

    def _windows(self, words: WordHashes) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate windows (text index, item index, start, end) around piece hits, merging overlaps."""
        if not self._lengths:
            return
        positions, pieces = np.concatenate(
            [self._hits(words, length) for length in self._lengths], axis=1
        )
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        items = self._items[pieces]
        aligned_starts = positions - self._offsets[pieces]
        order = np.lexsort((aligned_starts, items, text_indices))
        text_indices = text_indices[order]
        items = items[order]
        aligned_starts = aligned_starts[order]
        starts = np.maximum(
            aligned_starts - self._budgets[items], words.bounds[text_indices]
        )
        ends = np.minimum(
            aligned_starts + self._sizes[items] + self._budgets[items],
            words.bounds[text_indices + 1],
        )
        is_new_window = np.ones(len(starts), bool)
        is_new_window[1:] = (
            (np.diff(text_indices) != 0)
            | (np.diff(items) != 0)
            | (starts[1:] > ends[:-1])
        )
        for run_start, run_end in pairwise(
            [*np.flatnonzero(is_new_window).tolist(), len(starts)]
        ):
            yield int(text_indices[run_start]), int(items[run_start]), int(
                starts[run_start]
            ), int(ends[run_end - 1])

    def _hits(self, words: WordHashes, length: int) -> np.ndarray:
        """Return the word positions and piece indices of all hash matches for pieces of the given length."""
        ngram_hashes = hash_ngrams(words.hashes, length)
        positions = np.flatnonzero(
            self._filter[(ngram_hashes >> self._shift).view(np.int64)]
        )
        lows, highs = (
            np.searchsorted(self._hashes, ngram_hashes[positions], side)
            for side in ("left", "right")
        )
        return np.array(
            [np.repeat(positions, highs - lows), concat_ranges(lows, highs - lows)]
        )
