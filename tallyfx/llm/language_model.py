"""An interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998) for scoring texts.

Tokens are the words of a text, ASCII-lowercased, followed by an EOS token. All training n-grams are counted, with no
pruning. Counting takes one shuffle for the vocabulary and one per order, highest first: the task that aggregates an
n-gram shard writes it, then emits its contributions to the suffix and context counts. N-grams are partitioned by their
own hash and pre-aggregated before the shuffle, so frequent words and phrases do not cause skew.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.llm.arrays import (
    ODD,
    lengths_to_offsets,
    extended,
    concat_ranges,
    hash_rows,
    find_runs,
    stable_argsort,
)
from tallyfx.llm.corpus import unwrap_rows, sanitize_text, wrap_rows
from tallyfx.llm.hash_arrays import ShardedHashMap
from tallyfx.llm.parcels import PAYLOAD_SCHEMA, pack, get_partition_id, unpack
from tallyfx.llm.tasks import map_batches, per_group, map_texts
from tallyfx.llm.words import WordHashes, iter_text_chunks, tokenize_on_whitespace
from tallyfx.sinks.folders import ScratchFolder, qualify_path, glob_paths

_EOS_HASH = np.uint64(1)
_UNKNOWN, _BEGIN, _FIRST_WORD = range(3)
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BATCH_BYTES = 3 * 2**20
_TEXT_BYTES_PER_SHARD = 6 * 2**20
_NGRAM_SHARDS_PER_WORD_SHARD = 6

_TOTALS_SCHEMA = pa.schema({"tokens": pa.int64(), "types": pa.int64()})
_COUNT_OF_COUNTS_SCHEMA = pa.schema(
    {
        "order": pa.int64(),
        "times": pa.int64(),
        "ngrams": pa.int64(),
        "total": pa.int64(),
    }
)
_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A handle to a stored model. It holds only statistics and paths, and can be pickled for use in another session.

    ``words`` maps a token to its count and ID. ``ngrams`` holds one map per order, starting at 1. The highest order
    stores raw n-gram counts. Lower orders store the adjusted count and the n-gram's statistics as a context: the total
    count of following tokens, and how many distinct tokens follow 1, 2 and 3+ times. ``root`` holds the same statistics
    for the empty context.
    """

    words: ShardedHashMap
    ngrams: tuple[ShardedHashMap, ...]
    discounts: tuple[tuple[float, float, float], ...]
    root: tuple[int, int, int, int]
    train_tokens: int
    vocabulary_size: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each text independently and return all rows with the following columns added or replaced.

        ``n_tokens``; ``n_known``, the number of in-vocabulary tokens; ``score``, the log10 probability of the text;
        ``perplexity``; and ``base_score``, the log10 probability under an add-one smoothed unigram baseline.
        A null or empty text is scored as a single EOS token. Out-of-vocabulary tokens share one extra vocabulary entry.
        """
        words, *ngrams = (
            table.for_lookups(docs.sparkSession) for table in (self.words, *self.ngrams)
        )
        model = replace(self, words=words, ngrams=tuple(ngrams))
        scored_df = wrap_rows(
            docs, scores=map_texts(docs, model._score_texts, _SCORES_TYPE, _BATCH_BYTES)
        )
        score_cols = {field.name: F.col("scores")[field.name] for field in _SCORES_TYPE}
        return unwrap_rows(
            scored_df,
            **score_cols,
            perplexity=F.pow(10.0, -score_cols["score"] / score_cols["n_tokens"]),
        )

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        counts, token_ids = self.words.look_up(tokens.hashes)
        sequence, positions = _pad_with_bos(token_ids, tokens.bounds, len(self.ngrams))
        token_metrics = (
            (counts > 0).astype(np.int64),
            np.log10((counts + 1) / (self.train_tokens + self.vocabulary_size + 1)),
            np.log10(self._probabilities(sequence)[positions]),
        )
        sums = (np.add.reduceat(values, tokens.bounds[:-1]) for values in token_metrics)
        return pa.StructArray.from_arrays(
            [np.diff(tokens.bounds), *sums], fields=list(_SCORES_TYPE)
        )

    def _probabilities(self, sequence: np.ndarray) -> np.ndarray:
        """Return each token's conditional probability, interpolated from the uniform distribution up through all orders."""
        probabilities = np.full(len(sequence), 1 / (self.vocabulary_size + 1))
        context_stats, context_keys = np.array(self.root)[:, None], ODD
        for table, discounts in zip(self.ngrams, self.discounts):
            keys = extended(context_keys, sequence)
            ngram_stats = table.look_up(keys)
            discounted_counts = (
                ngram_stats[0]
                - np.array([0, *discounts])[np.minimum(ngram_stats[0], 3)]
            )
            total = np.roll(context_stats[0], 1)
            backoff_mass = np.roll(
                sum(
                    discount * n_distinct
                    for discount, n_distinct in zip(discounts, context_stats[1:])
                ),
                1,
            )
            probabilities = np.where(
                total > 0,
                (discounted_counts + backoff_mass * probabilities)
                / np.maximum(total, 1),
                probabilities,
            )
            context_stats, context_keys = ngram_stats[1:], np.roll(keys, 1)
        return probabilities


def train_kneser_ney(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> KneserNeyModel:
    """Train a model on the ``text`` column and write it to a folder accessible to all executors.

    The folder must be new, because workers keep its files memory-mapped. The default is under ``spark.checkpoint.dir``
    and lasts until the enclosing ``run_scope`` exits. Rows are not deduplicated, and null texts are treated as empty.
    A model trained on no rows assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts_df = docs.select(sanitize_text().alias("text"))
    folder = qualify_path(
        spark, folder or ScratchFolder.for_run(spark, "language-model").path
    )
    if glob_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    num_shards = (
        texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) // _TEXT_BYTES_PER_SHARD + 1
    prefix = f"{folder}/{uuid.uuid4().hex}"
    words = ShardedHashMap(
        f"{prefix}-words",
        num_shards // _NGRAM_SHARDS_PER_WORD_SHARD + 1,
        2,
        whole_keys=True,
    )
    ngrams = tuple(
        ShardedHashMap(f"{prefix}-{n}-grams", num_shards, 1 if n == order else 5)
        for n in range(1, order + 1)
    )

    with ScratchFolder(spark) as scratch:
        counts_df = _add_empty_shard_payloads(
            map_batches(texts_df, partial(_count_words, words), PAYLOAD_SCHEMA), words
        )
        totals_df = scratch.save(
            per_group(counts_df, ["part"], partial(_store_words, words), _TOTALS_SCHEMA)
        )
        train_tokens, vocabulary_size = totals_df.agg(
            F.sum("tokens"), F.sum("types")
        ).first()
        counts_df = map_batches(
            texts_df,
            partial(_count_ngrams, words.for_lookups(spark), ngrams),
            PAYLOAD_SCHEMA,
        )
        for n in range(order, 0, -1):
            counts_df = _add_empty_shard_payloads(counts_df, ngrams[n - 1])
            counts_df = per_group(
                counts_df, ["part"], partial(_store_ngrams, ngrams[:n]), PAYLOAD_SCHEMA
            )
        scratch.save(counts_df)

    count_of_counts_df = map_batches(
        spark.range(num_shards),
        partial(_compute_count_of_counts, ngrams),
        _COUNT_OF_COUNTS_SCHEMA,
    )
    n_distinct, totals = np.zeros((2, order, 6), np.int64)
    for n, frequency, *sums in (
        count_of_counts_df.groupBy("order", "times").sum("ngrams", "total").collect()
    ):
        n_distinct[n - 1, frequency], totals[n - 1, frequency] = sums
    root = tuple(
        map(
            int,
            (
                totals[0].sum(),
                n_distinct[0, 1],
                n_distinct[0, 2],
                n_distinct[0, 3:].sum(),
            ),
        )
    )
    discounts = tuple(
        _estimate_discounts(count_of_counts) for count_of_counts in n_distinct.tolist()
    )
    return KneserNeyModel(words, ngrams, discounts, root, train_tokens, vocabulary_size)


def _estimate_discounts(count_of_counts: list[int]) -> tuple[float, float, float]:
    """Estimate the three discounts for one order. ``count_of_counts[k]`` is the number of n-grams with count k."""
    if not all(count_of_counts[1:5]):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = tuple(
        k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _add_empty_shard_payloads(parcels: DataFrame, table: ShardedHashMap) -> DataFrame:
    """Add an empty payload per shard, so every shard is written and a missing file is an error, not a zero count."""
    return parcels.union(
        parcels.sparkSession.range(table.shards).select("id", F.lit(False), F.lit(b""))
    )


def _tokenize(texts: pa.Array) -> WordHashes:
    tokenized = [tokenize_on_whitespace(chunk) for chunk in iter_text_chunks(texts)]
    hashes = np.concatenate(
        [np.insert(words.hashes, words.bounds[1:], _EOS_HASH) for words in tokenized]
    )
    return WordHashes(
        hashes,
        lengths_to_offsets(
            np.concatenate([np.diff(words.bounds) + 1 for words in tokenized])
        ),
    )


def _pad_with_bos(
    token_ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend BOS tokens to each text. Return the padded sequence and the positions of the original tokens in it."""
    padded_offsets = offsets + (order - 1) * np.arange(len(offsets))
    positions = concat_ranges(padded_offsets[:-1] + order - 1, np.diff(offsets))
    sequence = np.full(padded_offsets[-1], _BEGIN, np.uint64)
    sequence[positions] = token_ids
    return sequence, positions


def _count_words(words: ShardedHashMap, batch: pa.RecordBatch) -> Iterator[pa.Table]:
    for texts in iter_text_chunks(batch["text"], 4 * _BATCH_BYTES):
        hashes = np.sort(_tokenize(texts).hashes)
        starts, counts = find_runs(hashes)
        yield pack(words.shard_of(hashes[starts]), [hashes[starts], counts])


def _store_words(words: ShardedHashMap, parcels: pa.Table) -> pa.Table:
    """Aggregate and write a vocabulary shard. Frequent words get low IDs to keep n-gram payloads small."""
    records = unpack(parcels, 2)
    shard = get_partition_id(parcels)
    (hashes,), (counts,) = _sum_by_key(
        stable_argsort(records[0]), records[:1], records[1:]
    )
    token_ids = np.empty_like(counts)
    token_ids[stable_argsort(counts)[::-1]] = (
        _FIRST_WORD + shard + words.shards * np.arange(len(counts))
    )
    words.write(shard, hashes, np.array([counts, token_ids]))
    return pa.table([[int(counts.sum())], [len(counts)]], schema=_TOTALS_SCHEMA)


def _count_ngrams(
    words: ShardedHashMap, tables: tuple[ShardedHashMap, ...], batch: pa.RecordBatch
) -> Iterator[pa.Table]:
    for texts in iter_text_chunks(batch["text"], _BATCH_BYTES):
        tokens = _tokenize(texts)
        sequence, positions = _pad_with_bos(
            words.look_up(tokens.hashes)[1], tokens.bounds, len(tables)
        )
        ngrams = np.array(
            [sequence[positions - lag] for lag in reversed(range(len(tables)))]
        )
        yield _pack_contributions(
            tables[-1], ngrams, [np.ones(len(positions), np.uint64)]
        )


def _store_ngrams(tables: tuple[ShardedHashMap, ...], parcels: pa.Table) -> pa.Table:
    """Aggregate and write a shard of the last table, and return its contributions to the next lower order."""
    *lower_tables, table = tables
    ngrams, fields = np.split(
        unpack(parcels, len(tables) + table.field_count), [len(tables)]
    )
    ngrams, fields = _sum_by_key(stable_argsort(hash_rows(ngrams)), ngrams, fields)
    table.write(get_partition_id(parcels), hash_rows(ngrams), fields)
    if not lower_tables:
        return PAYLOAD_SCHEMA.empty_table()
    # An all-BOS sequence is a context but never an observed n-gram.
    is_observed = fields[0] > 0
    ngrams = ngrams.compress(is_observed, axis=1)
    counts = fields[0][is_observed]
    # Suffixes use continuation counts (distinct predecessors). One that starts a text has none, so keeps its raw count.
    suffix_payloads = _pack_contributions(
        lower_tables[-1], ngrams[1:], [np.where(ngrams[1] == _BEGIN, counts, 1)]
    )
    context_payloads = _pack_contributions(
        lower_tables[-1],
        ngrams[:-1],
        [counts, counts == 1, counts == 2, counts > 2],
        first_field=1,
    )
    return pa.concat_tables([suffix_payloads, context_payloads])


def _pack_contributions(
    table: ShardedHashMap,
    ngrams: np.ndarray,
    increments: list[np.ndarray],
    first_field: int = 0,
) -> pa.Table:
    """Pack increments to consecutive n-gram fields into payloads, sorted by first word for better compression."""
    ngrams, sums = _sum_by_key(
        stable_argsort(ngrams[0] << 21 | hash_rows(ngrams) >> 43), ngrams, increments
    )
    fields = [np.zeros(ngrams.shape[1], np.uint8)] * table.field_count
    fields[first_field : first_field + len(sums)] = sums
    return pack(table.shard_of(hash_rows(ngrams)), [*ngrams, *fields])


def _sum_by_key(
    order: np.ndarray, keys: np.ndarray, values: np.ndarray | list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their summed values. ``order`` is a permutation that makes equal keys adjacent."""
    starts, _ = find_runs(*(key[order] for key in keys))
    sums = [
        np.add.reduceat(column[order], starts, dtype=np.uint64) for column in values
    ]
    return keys.take(order[starts], axis=1), np.array(sums)


def _compute_count_of_counts(
    tables: tuple[ShardedHashMap, ...], shards: pa.RecordBatch
) -> Iterator[pa.Table]:
    """For each shard and order, yield the number and total count of n-grams with counts of 1, 2, 3, 4 and 5+."""
    for shard in shards["id"].to_pylist():
        for order, table in enumerate(tables, 1):
            rows, key_counts = table.distinct_rows(shard)
            frequency_bins = np.minimum(rows[0], 5)
            sums = (
                np.bincount(frequency_bins, weights, 6).astype(np.int64)
                for weights in (key_counts, key_counts * rows[0])
            )
            yield pa.table(
                [np.full(6, order), np.arange(6), *sums], schema=_COUNT_OF_COUNTS_SCHEMA
            )
