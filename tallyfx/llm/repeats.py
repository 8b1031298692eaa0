"""Exact substring deduplication using suffix arrays of bounded size.

A *window* is ``min_bytes`` consecutive bytes, and a *piece* is a slice of one document that represents the windows it
contains. No corpus-wide suffix array is built. Instead, pieces are routed to *shards* so that identical windows are
co-located, and ``bwt`` compares the actual bytes within each shard to find the duplicates:

1. Each window is keyed by its *anchor* (minimizer), a shorter substring selected by content. Adjacent windows usually
   share an anchor.
2. Anchors are counted across the corpus. Windows whose anchor occurs only once can't be duplicates and are filtered out.
3. All windows with the same anchor are routed by its *home region*, a region of one document that contains it. A copied
   passage is therefore shuffled to its original's shard as one piece rather than window by window.
4. An anchor too frequent for one shard is salted across several. The first occurrence of each distinct window in those
   shards goes through another pass, with the whole window as its anchor, until no shard needs splitting.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfx.llm import bwt
from tallyfx.llm.arrays import (
    ODD,
    lengths_to_offsets,
    hash_spans,
    mix64,
    sliding_uint64,
    is_run_start,
    chunk_slices,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from tallyfx.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    doc_key_exprs,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from tallyfx.llm.parcels import PAYLOAD_SCHEMA, pack, get_partition_id, unpack
from tallyfx.llm.tasks import per_group
from tallyfx.sinks.folders import ScratchFolder, materialize

_PIECE_FIELDS = {
    "place": pa.int64(),
    "tie": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "data": pa.binary(),
}
_PIECE_SCHEMA = pa.schema(_PIECE_FIELDS)
_ROUTED_PIECE_SCHEMA = pa.schema(
    _PIECE_FIELDS | {"shard": pa.int64(), "is_split": pa.bool_()}
)

_BLOCK_BYTES = 2**17
_ANCHORS_PER_PART = 2**18
_ANCHORS_PER_HOME = 64


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_copies: int = 256
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Substrings are
    matched against the original input, may overlap and never cross document boundaries. ``max_copies`` bounds an
    anchor's occurrences per shard; it only controls how the work is partitioned.

    Returns every input row with these columns added or replaced: ``n_bytes`` and ``n_removed``; ``removed``, the
    maximal removed spans as UTF-8 byte offsets (start, end); and ``kept``, the remaining bytes. A span boundary may
    fall inside a multi-byte character, so decode ``kept`` leniently. Null texts are treated as empty. Null ids sort
    last, different texts with the same id are ordered by hash, and rows with the same id and text are treated as one
    document and get the same result.
    """
    if min_bytes < 1 or max_copies < 4:
        raise ValueError("min_bytes must be at least 1 and max_copies at least 4")
    with ScratchFolder(docs.sparkSession) as scratch:
        pieces = _split_into_pieces(select_keyed_texts(docs), min_bytes)
        repeats, anchor_bytes = [pieces.limit(0)], min(
            min_bytes, max(8, 2 * min_bytes // 5)
        )
        for seed in count():
            total_bytes = pieces.agg(F.sum(F.col("end") - F.col("start"))).first()[0]
            if not total_bytes:
                break
            results = scratch.save(
                _DedupPass(min_bytes, anchor_bytes, max_copies, total_bytes, seed).run(
                    pieces
                )
            )
            repeats.append(results.where(F.isnull("data")))
            pieces, anchor_bytes = results.where(F.isnotnull("data")), min_bytes
        removed = materialize(
            _merge_repeat_spans(reduce(DataFrame.unionByName, repeats))
        )
    return _remove_spans(docs, removed)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. In periodic text, a run contains several ``copies`` of it."""

    piece: np.ndarray
    offset: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    copies: np.ndarray
    region: np.ndarray


@dataclass(frozen=True)
class _DedupPass:
    """A single pass that routes pieces totalling ``size`` bytes to shards and finds the duplicates in each shard."""

    window_bytes: int
    anchor_bytes: int
    max_copies: int
    size: int
    seed: int

    @property
    def _spacing(self) -> int:
        """The expected distance between anchors."""
        return (self.window_bytes - self.anchor_bytes) // 2 + 1

    @property
    def _parts(self) -> int:
        return self.size // (self._spacing * _ANCHORS_PER_PART) + 1

    def run(self, pieces: DataFrame) -> DataFrame:
        """Return duplicate spans as pieces with null ``data``, and unresolved spans as pieces with ``data`` set."""
        partitioned = pieces.withColumn(
            "part", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "start"), self._parts)
        )
        anchor_counts = per_group(
            partitioned, ["part"], self._count_anchors, PAYLOAD_SCHEMA
        )
        home_regions = per_group(
            anchor_counts, ["part"], self._choose_homes, PAYLOAD_SCHEMA
        )
        cogrouped = partitioned.groupBy("part").cogroup(home_regions.groupBy("part"))
        routed = cogrouped.applyInArrow(
            lambda partition_pieces, home_payloads: self._route(
                partition_pieces, home_payloads
            ),
            from_arrow_schema(_ROUTED_PIECE_SCHEMA),
        )
        by_shard = routed.withColumn("part", F.pmod("shard", self._parts))
        return per_group(
            by_shard,
            ["part"],
            partial(_find_repeats_in_shards, self.window_bytes),
            _PIECE_SCHEMA,
        )

    def _count_anchors(self, pieces: pa.Table) -> pa.Table:
        """Pre-aggregate a partition's anchor counts into one record per distinct anchor."""
        runs = self._stretches(pieces)
        order = stable_argsort(runs.anchor)
        starts, _ = find_runs(runs.anchor[order])
        counts = np.add.reduceat(runs.copies[order], starts)
        anchors = runs.anchor[order[starts]]
        regions = np.minimum.reduceat(runs.region[order], starts)
        return pack(
            anchors % self._parts,
            [anchors, regions, counts, np.full(len(starts), get_partition_id(pieces))],
        )

    def _choose_homes(self, anchor_counts: pa.Table) -> pa.Table:
        """Emit each repeated anchor's home region and total count to every partition that contains the anchor."""
        records = unpack(anchor_counts, 4)
        anchors, regions, counts, source_partitions = records[
            :, stable_argsort(records[0])
        ]
        starts, lengths = find_runs(anchors)
        home_regions = np.repeat(np.minimum.reduceat(regions, starts), lengths)
        totals = np.repeat(np.add.reduceat(counts, starts), lengths)
        is_repeated = totals > 1
        return pack(
            source_partitions[is_repeated],
            [anchors[is_repeated], home_regions[is_repeated], totals[is_repeated]],
        )

    def _route(self, pieces: pa.Table, home_payloads: pa.Table) -> pa.Table:
        """Extract the windows with repeated anchors, merging adjacent windows assigned to the same shard."""
        if not home_payloads.num_rows:
            return _ROUTED_PIECE_SCHEMA.empty_table()
        records = unpack(home_payloads, 3)
        runs = self._stretches(pieces)
        anchors, home_regions, totals = records[:, stable_argsort(records[0])]
        anchor_indices = np.searchsorted(anchors, runs.anchor) % len(anchors)
        repeated_indices = np.flatnonzero(anchors[anchor_indices] == runs.anchor)
        piece_indices = runs.piece[repeated_indices]
        anchor_indices = anchor_indices[repeated_indices]
        # Round up to a power of two so that adjacent anchors with similar counts get the same salt.
        n_salts = (
            2 ** np.ceil(np.log2(np.ceil(totals[anchor_indices] / self.max_copies)))
        ).astype(np.uint64)
        salts = (
            mix64(
                self._document_hashes(pieces)
                + _column_to_numpy(pieces, "start").view(np.uint64)
            )[piece_indices]
            % n_salts
        )
        shards = mix64(mix64(home_regions[anchor_indices]) + n_salts + salts)
        starts, _ = find_runs(
            piece_indices, shards, repeated_indices - np.arange(len(repeated_indices))
        )
        window_counts = np.add.reduceat(runs.windows[repeated_indices], starts)
        sliced = _slice_pieces(
            pieces,
            piece_indices[starts],
            runs.offset[repeated_indices[starts]],
            window_counts + self.window_bytes - 1,
        )
        return pa.table(
            [*sliced.columns, shards[starts].view(np.int64), n_salts[starts] > 1],
            schema=_ROUTED_PIECE_SCHEMA,
        )

    def _document_hashes(self, pieces: pa.Table) -> np.ndarray:
        return mix64(
            mix64(_column_to_numpy(pieces, "place"))
            + _column_to_numpy(pieces, "tie").view(np.uint64)
            + self.seed
        )

    def _stretches(self, pieces: pa.Table) -> _AnchorRuns:
        sizes = pc.binary_length(pieces["data"]).to_numpy()
        chunk_runs = []
        for chunk in chunk_slices(sizes, _BLOCK_BYTES):
            piece_indices, *other_fields = self._anchor_runs(
                _concat_bytes(pieces["data"][chunk]), lengths_to_offsets(sizes[chunk])
            )
            chunk_runs.append((piece_indices + chunk.start, *other_fields))
        piece_indices, offsets, window_counts, anchors, anchor_counts = map(
            np.concatenate, zip(*chunk_runs)
        )
        local_regions = (
            _column_to_numpy(pieces, "start")[piece_indices] + offsets
        ) // (_ANCHORS_PER_HOME * self._spacing)
        regions = (self._document_hashes(pieces) >> 24)[
            piece_indices
        ] + local_regions.view(np.uint64)
        return _AnchorRuns(
            piece_indices, offsets, window_counts, anchors, anchor_counts, regions
        )

    def _anchor_runs(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find runs of windows sharing an anchor, which starts at the lowest eight-byte hash (leftmost on ties)."""
        n_candidates = self.window_bytes - self.anchor_bytes + 1
        width = 1
        minimizers = sliding_uint64(data) * ODD >> 32 << 32 | np.arange(
            len(data), dtype=np.uint64
        )
        while (step := min(width, n_candidates - width)) > 0:
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        is_boundary = np.append(is_run_start(minimizers), True)
        is_boundary[bounds[:-1]] = is_boundary[bounds[1:] - self.window_bytes + 1] = (
            True
        )
        run_bounds = np.flatnonzero(is_boundary)
        piece_indices = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
        in_bounds = run_bounds[:-1] + self.window_bytes <= bounds[piece_indices + 1]
        piece_indices = piece_indices[in_bounds]
        run_offsets = run_bounds[:-1][in_bounds]
        window_counts = np.diff(run_bounds)[in_bounds]
        anchors = hash_spans(
            data,
            minimizers[run_offsets].astype(np.uint32),
            np.full(len(run_offsets), self.anchor_bytes),
        )
        starts, anchor_counts = find_runs(piece_indices, anchors)
        piece_indices = piece_indices[starts]
        return (
            piece_indices,
            run_offsets[starts] - bounds[piece_indices],
            np.add.reduceat(window_counts, starts),
            anchors[starts],
            anchor_counts,
        )


def _find_repeats_in_shards(window_bytes: int, routed: pa.Table) -> pa.Table:
    """Find duplicates in blocks of whole shards. Shards can share a block, as any earlier copy proves a duplicate."""
    routed = routed.sort_by("shard")
    starts, _ = find_runs(_column_to_numpy(routed, "shard"))
    shard_sizes = np.add.reduceat(pc.binary_length(routed["data"]).to_numpy(), starts)
    shard_bounds = [*starts, routed.num_rows]
    blocks = (
        routed[shard_bounds[shards.start] : shard_bounds[shards.stop]]
        for shards in chunk_slices(shard_sizes, _BLOCK_BYTES)
    )
    return pa.concat_tables(
        _find_repeats_in_block(block, window_bytes) for block in blocks
    ).combine_chunks()


def _find_repeats_in_block(pieces: pa.Table, window_bytes: int) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
    )
    data = _concat_bytes(pieces["data"])
    sizes = pc.binary_length(pieces["data"]).to_numpy()
    bounds = lengths_to_offsets(sizes)
    window_counts = sizes - window_bytes + 1
    positions = concat_ranges(bounds[:-1], window_counts)
    piece_indices = np.repeat(np.arange(len(sizes)), window_counts)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[positions] = True
    is_repeat = (
        bwt.find_first_occurrences(data, window_bytes, is_window_start)[positions]
        < positions
    )

    starts, lengths = find_runs(piece_indices, is_repeat)
    should_emit = (
        is_repeat[starts] | _column_to_numpy(pieces, "is_split")[piece_indices[starts]]
    )
    starts = starts[should_emit]
    lengths = lengths[should_emit]
    results = _slice_pieces(
        pieces,
        piece_indices[starts],
        positions[starts] - bounds[piece_indices[starts]],
        lengths + window_bytes - 1,
    )
    unresolved_data = pc.if_else(pa.array(is_repeat[starts]), None, results["data"])
    return results.drop_columns("data").append_column("data", unresolved_data)


def _slice_pieces(
    pieces: pa.Table, piece_indices: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Slice the selected pieces at the given byte offsets and sizes."""
    data = pieces["data"].to_pylist()
    starts = _column_to_numpy(pieces, "start")[piece_indices] + offsets
    slices = [
        data[index][offset : offset + size]
        for index, offset, size in zip(
            piece_indices.tolist(), offsets.tolist(), sizes.tolist()
        )
    ]
    doc_keys = (
        _column_to_numpy(pieces, name)[piece_indices] for name in DOC_KEY_COLUMNS
    )
    return pa.table([*doc_keys, starts, starts + sizes, slices], schema=_PIECE_SCHEMA)


def _column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _concat_bytes(data: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(data.to_pylist()), np.uint8)


def _split_into_pieces(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded size so that each window appears in exactly one piece."""
    size = F.length("data").cast("long")
    encoded = texts.select(
        *DOC_KEY_COLUMNS, F.col("text").cast("binary").alias("data")
    ).where(size >= window_bytes)
    starts = F.explode(
        F.sequence(
            F.lit(0).cast("long"), size - window_bytes, F.lit(_BLOCK_BYTES).cast("long")
        )
    )
    start = F.col("start")
    max_bytes = _BLOCK_BYTES + window_bytes - 1
    return encoded.withColumn("start", starts).select(
        *DOC_KEY_COLUMNS,
        start,
        F.least(start + max_bytes, size).alias("end"),
        F.substring("data", start + 1, max_bytes).alias("data"),
    )


def _merge_repeat_spans(repeats: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping duplicate spans into the sorted array ``removed``."""
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    is_new_span = F.coalesce(
        F.col("start") > F.lag("end").over(window_spec), F.lit(True)
    )
    numbered = repeats.withColumn("opens", is_new_span).withColumn(
        "run", F.count_if("opens").over(window_spec)
    )
    merged = numbered.groupBy(*DOC_KEY_COLUMNS, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )


def _remove_spans(docs: DataFrame, removed: DataFrame) -> DataFrame:
    rows = wrap_rows(docs, **doc_key_exprs()).join(removed, DOC_KEY_COLUMNS, "left")
    rows = rows.withColumns(
        {
            "data": sanitize_text("row.text").cast("binary"),
            "removed": F.coalesce("removed", F.array()),
        }
    )
    size = F.length("data").cast("long")
    starts = F.array_prepend("removed.end", F.lit(0).cast("long"))
    ends = F.array_append("removed.start", size)
    retained_segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("data", start + 1, end - start).cast("string"),
    )
    return unwrap_rows(
        rows,
        n_bytes=size,
        n_removed=F.aggregate(
            "removed",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed=F.col("removed"),
        kept=F.array_join(retained_segments, "").cast("binary"),
    )
