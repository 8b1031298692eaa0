"""Tests for array utilities, word hashing, record packing and sharded hash maps."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfx.llm.arrays import mix64, chunk_slices, stable_argsort
from tallyfx.llm.corpus import deduplicate_documents
from tallyfx.llm.hash_arrays import ShardedHashMap
from tallyfx.llm.parcels import PAYLOAD_SCHEMA, pack, unpack
from tallyfx.llm.words import tokenize_casefolded, tokenize_on_whitespace
from tests.llm.corpora import documents, tokenize_words
from tests.support.comparison import collect_sorted_rows


@given(
    st.lists(
        st.integers(0, 2**64 - 1)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 5)
    )
)
def test_stable_argsort_matches_numpy(values):
    keys = np.array(values, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


def test_chunk_slices_cover_all_items_including_oversized_ones():
    assert list(chunk_slices(np.array([3, 3, 50, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert not list(chunk_slices(np.array([], np.int64), 5))


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAbÉé\0\x85\xa0 \t\n\x0b\x1c")
        | st.sampled_from(["a" * 17, "a" * 16 + "b"]),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokens = tokenize_on_whitespace(pa.array(texts))
    expected = [tokenize_words(text) for text in texts]
    assert np.diff(tokens.bounds).tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(all_words))
        == len(set(tokens.hashes.tolist()))
        == len(set(zip(all_words, tokens.hashes.tolist())))
    )


def test_tokenize_casefolded_ignores_case_and_punctuation():
    first, second = np.split(
        tokenize_casefolded(pa.array(["Die Straße, “42”!", "DIE\nSTRASSE 42"])).hashes,
        2,
    )
    assert first.tolist() == second.tolist()


@pytest.mark.parametrize("count", [0, 5, 3000])
def test_pack_routes_each_record_to_its_partition(count):
    ids = np.arange(count)
    partition_ids = np.where(ids % 50, 7, ids)
    fields = [ids, mix64(ids), np.zeros(count, np.uint8)]
    packed = pack(partition_ids, fields)
    assert sorted(packed["part"].to_pylist()) == sorted(set(partition_ids.tolist()))
    assert any(packed["compressed"].to_pylist()) == (count == 3000)
    for index, partition_id in enumerate(packed["part"].to_pylist()):
        assert unpack(packed[index : index + 1], 3).tolist() == [
            field[partition_ids == partition_id].tolist() for field in fields
        ]


VARIABLE_WIDTH_INTS = st.builds(
    lambda bits, offset: max(2**bits - offset, 0) % 2**64,
    st.integers(0, 64),
    st.integers(0, 2),
)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), VARIABLE_WIDTH_INTS, VARIABLE_WIDTH_INTS)))
def test_concatenated_small_payloads_round_trip_all_bit_widths(records):
    partition_ids, *fields = np.array(records, np.uint64).reshape(-1, 3).T
    packed = pack(partition_ids, fields)
    empty = pa.table([[0], [False], [b""]], schema=PAYLOAD_SCHEMA)
    expected = [
        list(record[1:]) for record in sorted(records, key=lambda record: record[0])
    ]
    assert (
        unpack(pa.concat_tables([empty, packed, empty, packed, empty]), 2).T.tolist()
        == expected * 2
    )


def test_packed_records_stay_compact_across_many_partitions():
    ids = np.arange(100_000)
    packed = pack(
        mix64(ids) % 5000, [2**40 + ids // 100, ids % 9000, np.ones(len(ids), np.uint8)]
    )
    assert not any(packed["compressed"].to_pylist())
    assert sum(map(len, packed["records"].to_pylist())) < 5 * len(ids)


@pytest.mark.parametrize("whole_keys", [False, True])
def test_hash_map_returns_stored_rows_and_zeros_for_missing_keys(tmp_path, whole_keys):
    hash_map = ShardedHashMap(str(tmp_path), 3, 2, whole_keys)
    ids = np.arange(600_000)
    keys = mix64(ids)
    rows = np.array([ids % 700 + 1, ids % 3 * 2**40])
    is_stored = (ids % 4 > 0) & (hash_map.shard_of(keys) != 2)
    for shard in range(3):
        shard_indices = np.flatnonzero(is_stored & (hash_map.shard_of(keys) == shard))
        shard_indices = shard_indices[np.argsort(keys[shard_indices])]
        hash_map.write(shard, keys[shard_indices], rows[:, shard_indices])
    assert (hash_map.look_up(keys) == rows * is_stored).all()


def test_lookup_raises_on_missing_shard(tmp_path):
    with pytest.raises(FileNotFoundError):
        ShardedHashMap(str(tmp_path), 1, 1).look_up(np.array([1], np.uint64))


def test_deduplicates_documents_by_id_and_text(spark):
    docs = documents(
        spark,
        [
            (1, "a", "en"),
            (1, "a", "de"),
            (1, "b"),
            (None, None),
            (None, None),
            (2, "a"),
        ],
    )
    assert collect_sorted_rows(deduplicate_documents(docs), "doc_id", "text") == [
        (None, None),
        (1, "a"),
        (1, "b"),
        (2, "a"),
    ]
