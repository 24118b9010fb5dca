"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

Documents with the same shingle set are collapsed into one *node*. Nodes whose signatures match in
a band share an LSH *bucket* and are candidates. A bucket can hold a third of the corpus, so its
pairs are never materialized. Instead:

1. Every node is compared with the *leader* (the most central node) of each of its buckets. This
   takes linear time and connects most of each duplicate cluster.
2. Candidates that are still in different groups are compared pairwise, so no edge is missed.

Both steps partition their nodes into *tiles* of bounded size. Pairs in a tile are first pruned by
signature. Full shingle sets are joined only for the remaining pairs, and only edges that merge
groups are emitted. Every intermediate table grows with the corpus, so none of them is broadcast.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.batches import map_texts, sizes_to_offsets, runs
from milepost.llm.corpus import document_key
from milepost.llm.minhash import SimilarityConfig
from milepost.llm.skew import aggregate_by_key
from milepost.operators.components import connected_components
from milepost.session import disable_auto_broadcast
from milepost.sources.scratch import ScratchTable, materialize

# Target nodes per block (one side of a tile). Blocks hold fewer if the shingle sets are large.
_BLOCK_NODES = 256
_TYPICAL_SHINGLE_COUNT = 2048
# Loads are scaled to integers so that their sums are deterministic across recomputation.
_BLOCK_CAPACITY = 2**20
# Number of edges that one graph contraction task can comfortably hold.
_EDGES_PER_TASK = 1_000_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_nodes: int = _BLOCK_NODES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each (`doc_id`, `text`) row.

    `component_id` is the smallest id in a connected component of near duplicates, and `kept` flags
    the document with that id. A null or wordless text has no shingles and matches nothing.
    Duplicate rows get the same result, and rows that share only an id are separate documents.
    `component_id` is null only if all ids in the group are. `block_nodes` does not affect results.
    """
    grouped = _assign_groups(docs, similarity or SimilarityConfig(), block_nodes)
    component_ids = aggregate_by_key(
        grouped, "group", F.min("doc_id").alias("component_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    labeled = grouped.join(component_ids.hint("merge"), "group")
    return labeled.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id and preserving all columns."""
    grouped = _assign_groups(docs, similarity or SimilarityConfig(), _BLOCK_NODES)
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "key")
    canonical_keys = grouped.groupBy("group").agg(F.min(sort_key)["key"].alias("key"))
    dedup_window = Window.partitionBy("key").orderBy("key")
    return (
        docs.select(document_key().alias("key"), F.struct("*").alias("document"))
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .join(canonical_keys.hint("merge"), "key", "left_semi")
        .select("document.*")
    )


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return `doc_id`, `key`, `n_shingles` and an arbitrary `group` id for each row."""
    texts = docs.select("doc_id", document_key().alias("key"), "text")
    with disable_auto_broadcast(docs.sparkSession), ExitStack() as stack:

        def stage(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(ScratchTable(df, label))

        sketches = stage(_compute_signatures(texts, similarity), "sketches")
        node_ids = aggregate_by_key(sketches, "content", F.min("row").alias("node"))
        nodes = sketches.filter("n_shingles > 0").withColumnRenamed("row", "node")
        distinct_nodes = nodes.join(node_ids, "node", "left_semi")
        members = stage(_bucket_members(distinct_nodes, similarity), "buckets")
        candidates = stage(
            _find_candidates(members, nodes, texts, similarity), "candidates"
        )
        members = stage(_with_leaders(members, candidates, block_nodes), "followers")

        edges = stage(_links(_leader_tiles(members), candidates, similarity), "links")
        groups = _find_components(edges)
        new_edges = stage(
            _links(_remaining_tiles(members, groups), candidates, similarity), "links"
        )
        if not new_edges.isEmpty():
            groups = _find_components(edges.union(new_edges))
        doc_nodes = sketches.join(node_ids, "content").select(
            "doc_id", "key", "n_shingles", "node"
        )
        return materialize(_with_group(doc_nodes, groups).drop("node"), "groups")


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add a row id, a MinHash signature and `content`, a digest of the shingle set."""

    def compute_sketches(chunk: pa.Array) -> tuple:
        shingles, offsets = similarity.shingle_sets(chunk)
        digests = [
            hashlib.sha256(shingles[a:b]).digest()[:16] for a, b in pairwise(offsets)
        ]
        signatures = [row.tobytes() for row in similarity.signatures(shingles, offsets)]
        return np.diff(offsets), digests, signatures

    sketches = map_texts(
        texts, compute_sketches, "n_shingles BIGINT, content BINARY, signature BINARY"
    )
    content = F.when(F.col("n_shingles") > 0, F.col("content")).otherwise(
        F.encode("key", "utf-8")
    )
    return sketches.withColumns(
        {"content": content, "row": F.monotonically_increasing_id()}
    )


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `bucket`, `band`, `node` and `bucket_size` for buckets with more than one node."""
    width, band = similarity.band_width, F.col("band")
    bands = F.explode(F.sequence(F.lit(0), F.lit(similarity.n_bands - 1))).alias("band")
    bucket = F.xxhash64(band, F.substring("signature", band * width + 1, width)).alias(
        "bucket"
    )
    entries = nodes.select("node", "signature", bands).select(bucket, "band", "node")
    bucket_sizes = aggregate_by_key(
        entries, "bucket", F.count("*").alias("bucket_size")
    )
    return entries.join(bucket_sizes.filter("bucket_size > 1"), "bucket")


def _find_candidates(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share a bucket, with their full shingle sets.

    The original document of a duplicate cluster appears in all of the cluster's large buckets, so
    the sum of a node's bucket sizes is used as its `centrality`.
    """

    def serialize_shingles(chunk: pa.Array) -> tuple:
        shingles, offsets = similarity.shingle_sets(chunk)
        return ([shingles[start:end].tobytes() for start, end in pairwise(offsets)],)

    centralities = members.groupBy("node").agg(F.sum("bucket_size").alias("centrality"))
    candidates = nodes.select("node", "key", "n_shingles", "signature").join(
        centralities, "node"
    )
    with_texts = texts.join(materialize(candidates, "wanted"), "key").dropDuplicates(
        ["key"]
    )
    return map_texts(
        with_texts.drop("doc_id", "key"), serialize_shingles, "shingles BINARY"
    )


def _with_leaders(
    members: DataFrame, candidates: DataFrame, block_nodes: int
) -> DataFrame:
    """Return non-leader members with their bucket's `leader` and `load` (block capacity used)."""
    fraction = (
        F.greatest(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1.0))
        / block_nodes
    )
    load = F.ceil(F.least(fraction, F.lit(1.0)) * _BLOCK_CAPACITY)
    scored = members.join(
        candidates.select("node", "centrality", load.alias("load")), "node"
    )
    leader = F.max_by("node", F.struct("centrality", "node")).alias("leader")
    followers = scored.join(
        aggregate_by_key(scored, "bucket", leader), "bucket"
    ).filter("node != leader")
    return followers.select("bucket", "band", "node", "leader", "load")


def _block_count(load: Column) -> Column:
    return F.ceil(load / _BLOCK_CAPACITY)


def _block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks_col))


def _leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles with a leader on the left and a block of its followers on the right."""
    followers = members.select("leader", "node", "load").distinct()
    leaders = aggregate_by_key(
        followers, "leader", _block_count(F.sum("load")).alias("n_blocks")
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    left = leaders.select(
        "leader", F.col("leader").alias("node"), block_ids.alias("block")
    )
    right = followers.join(leaders, "leader").select(
        "leader", "node", _block("n_blocks")
    )
    return left.union(right).select(
        F.concat_ws(":", "leader", "block").alias("tile"),
        F.lit(0).alias("band"),
        "node",
        F.col("node").alias("group"),
        (F.col("node") == F.col("leader")).alias("left"),
        (F.col("node") != F.col("leader")).alias("right"),
    )


def _remaining_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build tiles covering every pair of followers that share a bucket but not a group.

    A bucket's largest group gets separate blocks, which need not be compared with each other.
    """
    members = _with_group(members, groups)
    group_loads = members.groupBy("bucket", "group").agg(F.sum("load").alias("load"))
    buckets = group_loads.groupBy("bucket").agg(
        F.count("*").alias("n_groups"),
        F.max_by("group", "load").alias("largest"),
        _block_count(F.max("load")).alias("n_inside"),
        _block_count(F.sum("load") - F.max("load")).alias("n_outside"),
    )
    multi_group_buckets = materialize(buckets.filter("n_groups > 1"), "divided")
    in_largest = F.col("group") == F.col("largest")
    n_outside = F.col("n_outside")
    block = F.when(in_largest, n_outside + _block("n_inside")).otherwise(
        _block("n_outside")
    )
    n_tiles = F.when(in_largest, n_outside).otherwise(n_outside + F.col("n_inside"))
    low = F.least("block", "met")
    high = F.greatest("block", "met")
    return (
        members.join(multi_group_buckets, "bucket")
        .select(
            "*",
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("met"),
        )
        .select(
            F.concat_ws(":", "bucket", low, high).alias("tile"),
            "band",
            "node",
            "group",
            (F.col("block") == low).alias("left"),
            (F.col("block") == high).alias("right"),
        )
    )


def _links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough exactly verified edges (`a`, `b`) to connect all matches in each tile."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["seats"].flatten()
            is_candidate = np.zeros(len(entries), bool)
            for pairs in _candidate_pairs(batch["seats"], similarity):
                is_candidate[pairs] = True
            yield pa.RecordBatch.from_struct_array(entries.filter(is_candidate))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["seats"].flatten()
            nodes = entries.field("node").to_numpy()
            edges = []
            for pairs in _candidate_pairs(batch["seats"], similarity):
                edges.extend(_verify_pairs(entries, pairs, similarity))
            if edges:
                yield pa.record_batch(
                    list(nodes[np.transpose(edges)]), names=["a", "b"]
                )

    def group_by_tile(entries: DataFrame) -> DataFrame:
        entry_list = F.collect_list(F.struct(*entries.columns)).alias("seats")
        return (
            entries.repartition("tile").groupBy("tile").agg(entry_list).select("seats")
        )

    with_signatures = tiles.join(candidates.select("node", "signature"), "node")
    pruned = group_by_tile(with_signatures).mapInArrow(
        prune, with_signatures.schema.toNullable()
    )
    with_shingles = pruned.join(candidates.select("node", "shingles"), "node")
    return group_by_tile(with_shingles).mapInArrow(verify, "a BIGINT, b BIGINT")


def _candidate_pairs(
    tiles: pa.ListArray, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield each tile's pairs of entry indices that pass the Bayesian test, if there are any.

    A pair that shares several buckets is evaluated only in the bucket with the lowest band.
    """
    entries = tiles.flatten()
    band, group, left, right = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("band", "group", "left", "right")
    )
    signatures = np.frombuffer(
        b"".join(entries.field("signature").to_pylist()), np.uint8
    )
    signatures = signatures.reshape(len(entries), similarity.n_hashes)
    bands = similarity.band_numbers(signatures)
    for start, end in pairwise(sizes_to_offsets(tiles.value_lengths().to_numpy())):
        left_idx, right_idx = (
            start + np.flatnonzero(side[start:end]) for side in (left, right)
        )
        pair_mask = group[left_idx, None] != group[right_idx]
        if np.array_equal(left_idx, right_idx):
            pair_mask = np.triu(pair_mask)
        for earlier_band in bands[: band[start:end].min()]:
            pair_mask &= earlier_band[left_idx, None] != earlier_band[right_idx]
        rows, cols = np.nonzero(pair_mask)
        pairs = similarity.survivors(
            signatures, np.column_stack([left_idx[rows], right_idx[cols]])
        )
        if len(pairs):
            yield pairs


def _verify_pairs(
    entries: pa.StructArray, pairs: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the pairs that pass the exact similarity check and are not already connected.

    Each shingle set is encoded as a delta (symmetric difference) from the tile's majority set. Two
    sets differ exactly where their deltas do, and deltas are small for near duplicates, so they
    are compared instead of the full sets.
    """
    entry_indices, local_pairs = np.unique(pairs, return_inverse=True)
    local_pairs = local_pairs.reshape(pairs.shape)
    serialized = entries.field("shingles")
    sets = [
        np.frombuffer(serialized[idx].as_buffer(), np.uint64) for idx in entry_indices
    ]
    unique_shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    majority = unique_shingles[2 * counts > len(sets)]
    deltas = [np.setxor1d(shingles, majority, assume_unique=True) for shingles in sets]
    sizes, lengths = (
        np.fromiter(map(len, arrays), np.int64) for arrays in (sets, deltas)
    )
    offsets = sizes_to_offsets(lengths)
    vocabulary, shingles = np.unique(np.concatenate(deltas), return_inverse=True)
    last_source = np.full(len(vocabulary), -1)
    group = entries.field("group").to_numpy()[entry_indices]
    for source_pairs in np.split(
        local_pairs, np.flatnonzero(np.diff(local_pairs[:, 0])) + 1
    ):
        source = source_pairs[0, 0]
        targets = source_pairs[group[source_pairs[:, 1]] != group[source], 1]
        last_source[shingles[offsets[source] : offsets[source + 1]]] = source
        is_shared = (
            last_source[shingles[runs(offsets[targets], lengths[targets])]] == source
        )
        n_shared = np.diff(
            sizes_to_offsets(is_shared)[sizes_to_offsets(lengths[targets])]
        )
        n_different = lengths[source] + lengths[targets] - 2 * n_shared
        intersection_sizes = (sizes[source] + sizes[targets] - n_different) // 2
        for target in targets[
            similarity.holds(intersection_sizes, sizes[source], sizes[targets])
        ]:
            if group[target] != group[source]:
                group[group == group[target]] = group[source]
                yield entry_indices[source], entry_indices[target]


def _find_components(edges: DataFrame) -> DataFrame:
    n_tasks = max(1, math.ceil(edges.count() / _EDGES_PER_TASK))
    return connected_components(edges.coalesce(n_tasks))


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = df.join(groups, "node", "left")
    return joined.select(*df.columns, F.coalesce("component", "node").alias("group"))
