"""NumPy helpers shared by the executor-side code of several operators."""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def hash_rows(columns: np.ndarray) -> np.ndarray:
    """Compute one hash per row, given one array per column."""
    return reduce(extended, columns.astype(np.uint64, copy=False), ODD)


def extended(hashes: np.ndarray | np.uint64, column: np.ndarray) -> np.ndarray:
    """Combine row hashes with another column using multiplicative hashing. Only the high bits are well mixed."""
    return (hashes + column) * _FIRST


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers. Packing indices into the keys is several times faster."""
    keys, index_bits = keys.astype(np.uint64, copy=False), len(keys).bit_length()
    spare_bits = 64 - int(keys.max(initial=1)).bit_length()
    packed = keys << spare_bits >> index_bits << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & (2**index_bits - 1)).view(np.int64)
    return (
        order
        if spare_bits >= index_bits
        else order[np.argsort(keys[order], kind="stable")]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last item, is at most ``limit``."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty spans of bytes, eight bytes at a time."""
    windows = sliding_uint64(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    if len(long_ids := np.flatnonzero(lengths > 8)):
        counts = (lengths[long_ids] - 1) // 8
        span_ids = np.repeat(long_ids, counts)
        offsets = 8 * concat_ranges(1, counts)
        tail = (
            windows[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_ids] += np.add.reduceat(
            mix64(tail + offsets.astype(np.uint64) * ODD),
            lengths_to_offsets(counts)[:-1],
        )
    return mix64(hashes)
