"""Pack many small integer records into a few Spark rows, for stages that shuffle one record per word or window.

A Spark row costs about 40 bytes and a microsecond. A payload stores all records that one batch sends to one partition
(``part``) in a columnar layout, at a few bytes per record. The first field is delta-encoded, so records sorted by that
field take the least space.

Large payloads are compressed one byte plane at a time. However, a larger corpus has more partitions and therefore
smaller payloads. Payloads too small to compress are stored as varints, all encoded in one vectorized pass.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallyfx.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
)

PAYLOAD_SCHEMA = pa.schema(
    {"part": pa.int64(), "compressed": pa.bool_(), "records": pa.binary()}
)

_MIN_COMPRESSED_RECORDS = 256


def pack(partition_ids: np.ndarray, fields: Sequence[np.ndarray]) -> pa.Table:
    """Build one payload per partition from each record's partition id and one non-negative integer array per field."""
    order = stable_argsort(partition_ids)
    starts, counts = find_runs(partition_ids[order])
    is_large = counts >= _MIN_COMPRESSED_RECORDS
    tables = []
    for mask, encode in ((is_large, _encode_large), (~is_large, _encode_small)):
        record_indices, bounds = order[
            concat_ranges(starts[mask], counts[mask])
        ], lengths_to_offsets(counts[mask])
        first_field, *other_fields = (
            field[record_indices].astype("<u8", copy=False) for field in fields
        )
        deltas = np.diff(first_field, prepend=np.uint64(0))
        deltas[bounds[:-1]] = first_field[bounds[:-1]]
        encoded = encode([deltas, *other_fields], bounds)
        tables.append(
            pa.table(
                [
                    partition_ids[order[starts[mask]]].astype(np.int64),
                    is_large[mask],
                    encoded,
                ],
                schema=PAYLOAD_SCHEMA,
            )
        )
    return pa.concat_tables(tables)


def unpack(payloads: pa.Table, field_count: int) -> np.ndarray:
    """Decode all payloads into an array with one row per field and one column per record."""
    small, large = (
        payloads["records"].filter(pc.equal(payloads["compressed"], is_compressed))
        for is_compressed in (False, True)
    )
    chunks = [_decode_small(small, field_count), *_decode_large(large, field_count)]
    return np.concatenate(
        chunks,
        axis=1,
        out=np.empty((field_count, sum(chunk.shape[1] for chunk in chunks)), "<u8"),
    )


def get_partition_id(payloads: pa.Table) -> int:
    """Return the partition id shared by a group of payloads."""
    return payloads["part"][0].as_py()


def _encode_small(fields: list[np.ndarray], bounds: np.ndarray) -> pa.Array:
    values = np.empty(len(fields) * bounds[-1], np.uint64)
    for field, positions in zip(fields, _field_positions(bounds, len(fields))):
        values[positions] = field
    data, offsets = _to_varints(values)
    offsets = offsets[len(fields) * bounds].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _decode_small(payloads: pa.ChunkedArray, field_count: int) -> np.ndarray:
    values, offsets = _from_varints(
        np.frombuffer(b"".join(payloads.to_pylist()), np.uint8)
    )
    bounds = (
        np.searchsorted(
            offsets, lengths_to_offsets(pc.binary_length(payloads).to_numpy())
        )
        // field_count
    )
    fields = np.array(
        [values[positions] for positions in _field_positions(bounds, field_count)]
    )
    prefix_sums = np.insert(np.cumsum(fields[0]), 0, 0)
    fields[0] = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return fields


def _field_positions(bounds: np.ndarray, field_count: int) -> Iterator[np.ndarray]:
    """Return the positions of each field's values when every payload stores its fields consecutively."""
    counts = np.diff(bounds)
    base_positions = concat_ranges(field_count * bounds[:-1], counts)
    strides = np.repeat(counts, counts)
    return (
        base_positions + field_index * strides for field_index in range(field_count)
    )


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as LEB128 (seven data bits and a continuation bit per byte) and return the bytes and offsets."""
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 2**bits
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def _from_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_to_varints``, reading each value backward from its last byte."""
    last_positions = np.flatnonzero(data < 128)
    values = data[last_positions].astype(np.uint64)
    offsets = np.concatenate([[0], last_positions + 1])
    pending = np.flatnonzero(last_positions > offsets[:-1])
    positions = last_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        has_more = positions > offsets[pending]
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values, offsets


def _encode_large(fields: list[np.ndarray], bounds: np.ndarray) -> pa.Array:
    widths = [(int(field.max(initial=1)).bit_length() + 7) // 8 for field in fields]
    planes = [
        field.view(np.uint8)[byte::8].copy()
        for field, width in zip(fields, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, end in pairwise(bounds.tolist()):
        stream = compressor.compressobj(size=(end - start) * len(planes))
        blocks = [bytes(widths)]
        for plane in planes:
            # Flush a separate block per byte plane so that each plane gets its own entropy coding.
            blocks += stream.compress(plane[start:end]), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        payloads.append(b"".join([*blocks, stream.flush()]))
    return pa.array(payloads, pa.binary())


def _decode_large(payloads: pa.ChunkedArray, field_count: int) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for payload in payloads.to_pylist():
        widths = np.frombuffer(payload, np.uint8, field_count).astype(np.int64)
        planes = np.frombuffer(
            decompressor.decompress(payload[field_count:]), np.uint8
        ).reshape(widths.sum(), -1)
        records = np.zeros((field_count, planes.shape[1], 8), np.uint8)
        records[
            np.repeat(np.arange(field_count), widths), :, concat_ranges(0, widths)
        ] = planes
        fields = records.view("<u8")[:, :, 0]
        np.cumsum(fields[0], out=fields[0])
        yield fields
