"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes are assigned to *buckets* by index key. Any two nodes within the signature radius share a bucket.
3. Each bucket is merged into the candidate *cluster* of its highest-degree node, the cluster's *centre*. A text is
   therefore shuffled once per cluster rather than once per key, and candidate pairs are never materialized as rows.
4. Clusters are split into blocks of bounded size, with the centre replicated to each. A task links the nodes in a
   block using their full shingle sets and returns one edge per node.
5. In a multi-block cluster, nodes not yet linked to the centre are compared with the nodes in the other blocks. A node
   is pruned only if it has so many exclusive shingles that it provably has no match. This is the only step that can be
   quadratic in group size, which happens when the group has no centre similar to most of its linked members.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfx.llm.arrays import mix64, find_runs, stable_argsort
from tallyfx.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_id_from_sort_key,
    select_keyed_texts,
    doc_key_exprs,
    unwrap_rows,
    deduplicate_documents,
    wrap_rows,
)
from tallyfx.llm.minhash import (
    SignatureLayout,
    cluster_similar_sets,
    shingle_sets,
    meets_jaccard_threshold,
)
from tallyfx.llm.parcels import PAYLOAD_SCHEMA, pack, unpack
from tallyfx.llm.tasks import map_batches, per_group
from tallyfx.llm.words import iter_text_chunks
from tallyfx.operators.graph import connected_components
from tallyfx.operators.skew import broadcast_if_small, lookup_join, salted_join
from tallyfx.sinks.folders import ScratchFolder, materialize

_SKETCH_SCHEMA = pa.schema(
    dict.fromkeys((*DOC_KEY_COLUMNS, "n_shingles"), pa.int64())
    | {"digest": pa.binary(), "signature": pa.list_(pa.int64())}
)
_LINK_SCHEMA = pa.schema(
    dict.fromkeys(("centre", "node", "n_shingles", "weight", "root"), pa.int64())
    | {"extra": pa.list_(pa.int64())}
)
_EXCLUSIVE_COUNT_SCHEMA = pa.schema(
    dict.fromkeys(("centre", "node", "n_own"), pa.int64())
)

_BLOCK_BYTES = 2**22
_SHINGLES_PER_PARTITION = 2**20


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_nodes: int = 256,
) -> DataFrame:
    """Link and group documents whose word shingle sets meet the given Jaccard similarity threshold.

    Every pair within the signature radius is found. The radius is chosen so that a pair exactly at the threshold is
    missed with probability at most ``miss_rate``. Every link is verified against the full shingle sets.
    ``block_nodes`` only controls how the work is partitioned.

    Returns every input row with these columns added or replaced: ``n_shingles``; ``component_id``, the smallest
    ``doc_id`` in the document's connected component; and ``kept``, true for that canonical document. Null texts and
    texts without words are never linked. Null ids sort last, different texts with the same id are ordered by hash, and
    rows with the same id and text are treated as one document and get the same result.
    """
    groups = _Join.of(similarity, shingle_words, miss_rate, block_nodes).groups(
        select_keyed_texts(docs)
    )
    rows = wrap_rows(docs, **doc_key_exprs()).join(groups, DOC_KEY_COLUMNS)
    return unwrap_rows(
        rows,
        n_shingles=F.col("n_shingles"),
        component_id=doc_id_from_sort_key(F.col("first.place")),
        kept=_is_first_document(),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_nodes: int = 256,
) -> DataFrame:
    """Return one unchanged row for each document that ``near_duplicate_groups`` marks as ``kept``."""
    groups = _Join.of(similarity, shingle_words, miss_rate, block_nodes).groups(
        select_keyed_texts(docs)
    )
    duplicate_keys = broadcast_if_small(
        groups.filter(~_is_first_document()).select(*DOC_KEY_COLUMNS)
    )
    return unwrap_rows(
        wrap_rows(deduplicate_documents(docs), **doc_key_exprs()).join(
            duplicate_keys, DOC_KEY_COLUMNS, "left_anti"
        )
    )


def _is_first_document() -> Column:
    return F.col("first") == F.struct(*DOC_KEY_COLUMNS)


@dataclass(frozen=True)
class _Join:
    layout: SignatureLayout
    similarity: Fraction
    shingle_words: int
    block_nodes: int

    @classmethod
    def of(
        cls, similarity: float, shingle_words: int, miss_rate: float, block_nodes: int
    ) -> "_Join":
        threshold = Fraction(similarity).limit_denominator(10_000)
        return cls(
            SignatureLayout.for_similarity(similarity, miss_rate),
            threshold,
            shingle_words,
            block_nodes,
        )

    def groups(self, texts: DataFrame) -> DataFrame:
        """Return each document's key and ``n_shingles``, with the key of its group's first document as ``first``."""
        with ScratchFolder(texts.sparkSession) as scratch:
            sketches = scratch.save(map_batches(texts, self._sketch, _SKETCH_SCHEMA))
            nodes = scratch.save(_build_nodes(sketches))
            members = scratch.save(self._circles(nodes, scratch))
            candidate_nodes = nodes.join(members, "node", "left_semi").drop("digest")
            node_texts = scratch.save(
                self._contents(scratch.save(candidate_nodes), texts)
            )
            links = scratch.save(self._link_blocks(members, node_texts, scratch))
            links = links.unionByName(
                self._link_across_blocks(links, node_texts, scratch)
            )
            endpoints = F.greatest("node", "root").alias("high"), F.least(
                "node", "root"
            ).alias("low")
            edges = scratch.save(
                links.filter(F.col("node") != F.col("root"))
                .select(*endpoints)
                .distinct()
            )

            doc_key = F.struct(*DOC_KEY_COLUMNS)
            components = nodes.join(connected_components(edges), "node", "left")
            components = scratch.save(
                components.select(
                    "digest", F.coalesce("component", "node").alias("node")
                )
            )
            canonical_keys = salted_join(
                components,
                nodes.select("node", doc_key.alias("first")),
                ["node"],
                ["digest"],
            )
            rows = salted_join(
                sketches, canonical_keys, ["digest"], DOC_KEY_COLUMNS, "left"
            )
            return materialize(
                rows.select(
                    *DOC_KEY_COLUMNS,
                    "n_shingles",
                    F.coalesce("first", doc_key).alias("first"),
                )
            )

    def _sketch(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
        shingle_counts, digests, signatures = [], [], []
        for texts in iter_text_chunks(batch["text"]):
            sets = shingle_sets(texts, self.shingle_words)
            shingle_counts += map(len, sets)
            digests += map(xxhash.xxh3_128_digest, sets)
            signatures.extend(self.layout.sign(sets))
        yield pa.table(
            [
                *batch.select(DOC_KEY_COLUMNS).columns,
                shingle_counts,
                digests,
                signatures,
            ],
            schema=_SKETCH_SCHEMA,
        )

    def _circles(self, nodes: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Return the candidate cluster memberships (``centre``, ``node``) of every node that shares a bucket."""
        chunks = nodes.select(
            "node", F.posexplode("signature").alias("position", "chunk")
        )
        keys = chunks.select(
            "node",
            F.explode(self.layout.keys(F.col("position"), F.col("chunk"))).alias("key"),
        )
        buckets = scratch.save(
            keys.groupBy("key")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        collisions = scratch.save(salted_join(keys, buckets, ["key"], ["node"]))
        degrees = collisions.groupBy("node").agg(F.sum(F.col("size") - 1).alias("pull"))
        max_degree_node = F.max(F.struct("pull", "node"))["node"].alias("centre")
        centres = collisions.join(degrees, "node").groupBy("key").agg(max_degree_node)
        return (
            salted_join(collisions, centres, ["key"], ["node"])
            .select("centre", "node")
            .distinct()
        )

    def _contents(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Join each node to its ``text`` and add ``weight``, the bytes it counts towards the block size."""
        candidate_texts = texts.join(
            broadcast_if_small(nodes.select(*DOC_KEY_COLUMNS)),
            DOC_KEY_COLUMNS,
            "left_semi",
        )
        min_weight = F.lit(_BLOCK_BYTES // self.block_nodes)
        max_weight = F.lit(_BLOCK_BYTES)
        weight = F.least(F.greatest(F.octet_length("text"), min_weight), max_weight)
        return (
            nodes.join(candidate_texts, DOC_KEY_COLUMNS)
            .drop(*DOC_KEY_COLUMNS)
            .withColumn("weight", weight.cast("long"))
        )

    def _link_blocks(
        self, members: DataFrame, node_texts: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        clusters = (
            members.join(node_texts.select("node", "weight"), "node")
            .groupBy("centre")
            .agg(_blocks("blocks"))
        )
        block_ids = F.when(
            F.col("node") == F.col("centre"), _all_block_ids("blocks")
        ).otherwise(_assigned_block_ids("blocks"))
        split_clusters = scratch.save(clusters.filter("blocks > 1"))
        assignments = lookup_join(
            members, split_clusters, ["centre"], ["node"], "left"
        ).fillna({"blocks": 1})
        assignments = assignments.select(
            "centre",
            "node",
            F.explode(block_ids).alias("block"),
            (F.col("blocks") > 1).alias("is_cut"),
        )
        return self._link_each(assignments.join(node_texts, "node"))

    def _link_across_blocks(
        self, links: DataFrame, node_texts: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        split_cluster_links = links.filter(
            F.isnotnull("extra") & (F.col("node") != F.col("centre"))
        )
        is_unlinked = F.col("root") != F.col("centre")
        n_unlinked, n_extra_shingles = split_cluster_links.agg(
            F.count_if(is_unlinked), F.sum(F.size("extra"))
        ).first()
        if not n_unlinked:
            return links.limit(0)
        partition_batch = partial(
            _partition_shingles, n_extra_shingles // _SHINGLES_PER_PARTITION + 1
        )
        payloads = map_batches(
            split_cluster_links.select("centre", "node", "extra"),
            partition_batch,
            PAYLOAD_SCHEMA,
        )
        partial_counts = per_group(
            payloads, ["part"], _count_exclusive_shingles, _EXCLUSIVE_COUNT_SCHEMA
        )
        exclusive_counts = partial_counts.groupBy("centre", "node").agg(
            F.sum("n_own").alias("n_own")
        )
        members = split_cluster_links.select(
            "centre", "node", "n_shingles", "weight", is_unlinked.alias("is_loose")
        )
        min_sizes = scratch.save(
            members.groupBy("centre").agg(F.min("n_shingles").alias("smallest"))
        )
        members = lookup_join(members, min_sizes, ["centre"], ["node"]).join(
            exclusive_counts, ["centre", "node"], "left"
        )
        # Jaccard upper bound: the overlap has no exclusive shingles, and the other set is no smaller than the overlap.
        max_overlap = F.col("n_shingles") - F.zeroifnull("n_own")
        may_link = meets_jaccard_threshold(
            max_overlap,
            F.col("n_shingles") + F.greatest(max_overlap, "smallest"),
            self.similarity,
        )
        members = scratch.save(members.filter(may_link))

        grids = (
            members.groupBy("centre")
            .agg(_blocks("rows", F.col("is_loose")), _blocks("columns"))
            .filter("rows > 0")
        )
        members = lookup_join(members, scratch.save(grids), ["centre"], ["node"])
        row_tiles = F.transform(
            _all_block_ids("columns"),
            lambda column: _assigned_block_ids("rows")[0] * F.col("columns") + column,
        )
        column_tiles = F.transform(
            _all_block_ids("rows"),
            lambda row: row * F.col("columns") + _assigned_block_ids("columns")[0],
        )
        tiles = F.when(
            F.col("is_loose"), F.array_union(row_tiles, column_tiles)
        ).otherwise(column_tiles)
        assignments = members.select(
            "centre",
            "node",
            F.explode(tiles).alias("block"),
            F.lit(False).alias("is_cut"),
        )
        return self._link_each(assignments.join(node_texts, "node"))

    def _link_each(self, blocks: DataFrame) -> DataFrame:
        """Link the nodes in each block, assigning a cluster's blocks to tasks round-robin.

        Hash partitioning would often put several full blocks in the same task.
        """
        n_tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        assignments = blocks.withColumn(
            "task", F.pmod(F.hash("centre") + F.col("block"), n_tasks).cast("int")
        )
        return per_group(
            assignments.repartitionById(n_tasks, "task"),
            ["task", "centre", "block"],
            self._link,
            _LINK_SCHEMA,
        )

    def _link(self, block: pa.Table) -> pa.Table:
        """Return each node with its group's ``root`` and, in a split cluster, its shingles that the centre lacks."""
        nodes = block["node"].to_numpy()
        block = block.take(np.lexsort((nodes, nodes != block["centre"].to_numpy())))
        sets = shingle_sets(block["text"].combine_chunks(), self.shingle_words)
        signatures = (
            block["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sets), -1)
        )
        root_indices = cluster_similar_sets(
            sets, self.layout.symbols(signatures), self.layout.radius, self.similarity
        )
        is_split = block["is_cut"][0].as_py()
        extra_shingles = [
            (
                np.setdiff1d(shingles, sets[0], assume_unique=True).view(np.int64)
                if is_split
                else None
            )
            for shingles in sets
        ]
        passthrough_columns = block.select(
            ["centre", "node", "n_shingles", "weight"]
        ).columns
        return pa.table(
            [*passthrough_columns, block["node"].take(root_indices), extra_shingles],
            schema=_LINK_SCHEMA,
        )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return the first document for each distinct, non-empty shingle set, with node ids in document key order."""
    sketch_aggs = (F.first(name).alias(name) for name in ("n_shingles", "signature"))
    first_docs = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"), *sketch_aggs)
    )
    sorted_docs = first_docs.select(
        "digest", "first.*", "n_shingles", "signature"
    ).orderBy(*DOC_KEY_COLUMNS)
    return sorted_docs.withColumn("node", F.monotonically_increasing_id())


def _blocks(name: str, condition: Column | None = None) -> Column:
    weight = (
        F.col("weight") if condition is None else F.when(condition, F.col("weight"))
    )
    return F.ceil(F.sum(weight) / _BLOCK_BYTES).alias(name)


def _all_block_ids(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _assigned_block_ids(blocks: str) -> Column:
    return F.array(F.pmod(F.xxhash64("node"), blocks))


def _partition_shingles(parts: int, batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Hash-partition the batch's distinct (cluster, shingle) pairs, each with its count and one node containing it."""
    lengths = batch["extra"].value_lengths().to_numpy()
    centres, nodes = (
        np.repeat(batch[name].to_numpy(), lengths) for name in ("centre", "node")
    )
    keys = mix64(mix64(centres) + batch["extra"].flatten().to_numpy().view(np.uint64))
    order = stable_argsort(keys)
    starts, counts = find_runs(keys[order])
    first_indices = order[starts]
    yield pack(
        keys[first_indices] % parts,
        [keys[first_indices], centres[first_indices], nodes[first_indices], counts],
    )


def _count_exclusive_shingles(parcels: pa.Table) -> pa.Table:
    """Count each node's shingles in this partition that occur in no other node of its cluster."""
    records = unpack(parcels, 4)
    keys, centres, nodes, counts = records[:, stable_argsort(records[0])]
    starts, batch_counts = find_runs(keys)
    exclusive_indices = starts[(batch_counts == 1) & (counts[starts] == 1)]
    exclusive_indices = exclusive_indices[
        np.lexsort((nodes[exclusive_indices], centres[exclusive_indices]))
    ]
    starts, exclusive_counts = find_runs(
        centres[exclusive_indices], nodes[exclusive_indices]
    )
    return pa.table(
        [
            centres[exclusive_indices[starts]],
            nodes[exclusive_indices[starts]],
            exclusive_counts,
        ],
        schema=_EXCLUSIVE_COUNT_SCHEMA,
    )
