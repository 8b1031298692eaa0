"""A read-only map from 64-bit hashes to rows of integers, stored as sorted arrays that workers memory-map.

The hash space is range-partitioned into shards, each written by one task. A shard stores its sorted keys, a directory
of start offsets by prefix (about a dozen keys each), and each key's index into the shard's distinct rows. A key stored
as a 32-bit remainder takes five or six bytes including its row, with a false positive rate below 1 in 10^8 lookups.
"""

import uuid
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple, Self
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tallyfx.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    hash_rows,
    find_runs,
    stable_argsort,
)
from tallyfx.sinks.folders import get_size_in_bytes

MAX_SHIPPED_BYTES_KEY = "spark.tallyfx.maxShippedBytes"

_DEFAULT_MAX_SHIPPED_BYTES = 2**32
_MOUNTED_SCHEMES = ("", "file")
_MAX_KEYS_PER_PREFIX = 16


class _Shard(NamedTuple):
    directory: np.ndarray
    keys: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class ShardedHashMap:
    """The location and layout of a sharded map. Rows are passed and returned as arrays of shape (fields, rows)."""

    folder: str
    shards: int
    field_count: int
    whole_keys: bool = False
    is_shipped: bool = False

    def for_lookups(self, spark: SparkSession) -> Self:
        """Return the fully written map, ready for lookups on executors. Its folder name must be unique among maps.

        Remote files can't be memory-mapped, so ``addFile`` copies them to every executor, including replacements for
        lost executors. A map over the size limit stays in remote storage, and its shards are fetched on demand.
        """
        max_bytes = int(
            spark.conf.get(MAX_SHIPPED_BYTES_KEY, str(_DEFAULT_MAX_SHIPPED_BYTES))
        )
        if (
            urlsplit(self.folder).scheme in _MOUNTED_SCHEMES
            or get_size_in_bytes(spark, self.folder) > max_bytes
        ):
            return self
        spark.sparkContext.addFile(quote(self.folder, safe=":/@"), recursive=True)
        return replace(self, is_shipped=True)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key."""
        return (keys >> 1) // self._width

    def write(self, shard: int, keys: np.ndarray, rows: np.ndarray) -> None:
        """Write a shard from sorted, distinct keys. The write is atomic, so task retries are safe."""
        order = stable_argsort(hash_rows(rows) >> 24)
        is_new_row = is_run_start(*(field[order] for field in rows))
        row_numbers = np.empty(len(keys), np.min_scalar_type(is_new_row.sum()))
        row_numbers[order] = np.cumsum(is_new_row) - 1
        prefix_bits = (len(keys) // _MAX_KEYS_PER_PREFIX).bit_length()
        prefixes, remainders = self._split(keys, shard, prefix_bits)
        directory = lengths_to_offsets(
            np.bincount(prefixes, minlength=2**prefix_bits)
        ).astype(np.int32)
        unique_rows = rows[:, order[is_new_row]].astype(
            np.min_scalar_type(rows.max(initial=0))
        )
        arrays = _Shard(directory, remainders, row_numbers, unique_rows.T.ravel())
        table = pa.table(
            [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays],
            _Shard._fields,
        )

        filesystem, path = _resolve_filesystem(self._path(shard))
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, table.schema
        ) as writer:
            writer.write_table(table)
        filesystem.move(temp_path, path)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row, or zeros for a missing key. Distinct keys are searched once each, in sorted order."""
        order = stable_argsort(keys)
        is_new_key = is_run_start(keys[order])
        unique_keys = keys[order[is_new_key]]
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = np.cumsum(is_new_key) - 1
        shard_ids = self.shard_of(unique_keys)
        rows = np.zeros((len(unique_keys), self.field_count), np.int64)
        for start, count in zip(*find_runs(shard_ids)):
            shard = _load_shard(self._path(shard_id := int(shard_ids[start])))
            prefix_bits = (len(shard.directory) - 2).bit_length()
            hits, positions = _search_shard(
                shard,
                *self._split(unique_keys[start : start + count], shard_id, prefix_bits),
            )
            rows[start + hits] = shard.rows.reshape(-1, self.field_count).take(
                shard.row_numbers[positions], axis=0
            )
        return rows.take(inverse_indices, axis=0).T

    def distinct_rows(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows and the number of keys that map to each."""
        arrays = _load_shard(self._path(shard))
        return arrays.rows.reshape(-1, self.field_count).T.astype(
            np.int64
        ), np.bincount(arrays.row_numbers)

    def _path(self, shard: int) -> str:
        folder = (
            SparkFiles.get(self.folder.rpartition("/")[2])
            if self.is_shipped
            else self.folder
        )
        return f"{folder}/{shard}.arrow"

    @property
    def _width(self) -> int:
        """Half the size of a shard's hash range."""
        return -(-(2**63) // self.shards)

    def _split(
        self, keys: np.ndarray, shard: int, prefix_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        scaled_keys = ((keys >> 1) - shard * self._width) * (2 * self.shards)
        remainders = (
            keys
            if self.whole_keys
            else (scaled_keys >> (32 - prefix_bits)).astype(np.uint32)
        )
        return (scaled_keys >> 1 >> (63 - prefix_bits)).view(np.int64), remainders


def _search_shard(
    shard: _Shard, prefixes: np.ndarray, remainders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query indices and shard positions of matching keys, using a vectorized binary search."""
    lows = shard.directory[prefixes].astype(np.int64)
    highs = shard.directory[prefixes + 1].astype(np.int64) - 1
    candidates = np.flatnonzero(lows <= highs)
    lows = lows[candidates]
    highs = highs[candidates]
    remainders = remainders[candidates]
    for power in reversed(range(int((highs - lows).max(initial=0)).bit_length())):
        probes = np.minimum(lows + 2**power, highs)
        lows = np.where(shard.keys[probes] <= remainders, probes, lows)
    is_match = shard.keys[lows] == remainders
    return candidates[is_match], lows[is_match]


@lru_cache(maxsize=2**14)
def _mmap_shard(path: str) -> _Shard:
    with pa.memory_map(path) as source:
        return _deserialize_shard(source.read_buffer())


@lru_cache(maxsize=16)
def _fetch_shard(uri: str) -> _Shard:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as source:
        return _deserialize_shard(source.read_buffer())


def _load_shard(uri: str) -> _Shard:
    """Memory-map a local shard so that workers on the same host share its pages, or fetch a remote shard."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        _mmap_shard(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else _fetch_shard(uri)
    )


def _deserialize_shard(buffer: pa.Buffer) -> _Shard:
    return _Shard(
        *(
            column.values.to_numpy()
            for column in pa.ipc.open_file(buffer).get_batch(0).columns
        )
    )


@lru_cache(maxsize=2**14)
def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    return (
        (fs.LocalFileSystem(), parts.path)
        if parts.scheme in _MOUNTED_SCHEMES
        else fs.FileSystem.from_uri(uri)
    )
