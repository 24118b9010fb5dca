"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.sources.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by the component's minimum node ID.

    `edges` has the 64-bit endpoint columns `a` and `b`.

    Each task first contracts the edges within its own partition, so input partitioned by locality
    leaves little further work. Subgraphs that are not yet stars then go through a large-star and a
    small-star step (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) and are
    processed recursively. This takes few iterations regardless of chain length, each on fewer
    edges than the last, and no task ever holds more than one partition.
    """
    stars = _contract_to_stars(edges.select("a", "b")).rows
    roots = stars.select(F.col("lower").alias("higher"), "lower").distinct()
    return stars.union(roots).toDF("node", "component")


def _contract_to_stars(edges: DataFrame) -> ScratchTable:
    """Return an edge from each non-root node (`higher`) to its component's minimum (`lower`)."""
    contracted = ScratchTable(_contract_partitions(edges), "components")
    non_star_nodes = _non_star_nodes(contracted.rows)
    if non_star_nodes.isEmpty():
        return contracted
    with contracted as df:
        core_edges = df.join(
            non_star_nodes, F.col("higher") == F.col("node"), "left_semi"
        )
        with _contract_to_stars(_small_star(_large_star(core_edges))) as core_stars:
            leaf_edges = (
                df.join(core_stars, "higher", "left_anti")
                .join(core_stars.toDF("lower", "root"), "lower", "left")
                .select("higher", F.coalesce("root", "lower").alias("lower"))
            )
            return ScratchTable(leaf_edges.union(core_stars), "components")


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with one from every node to its minimum reachable node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not chunks:
            return
        nodes, endpoints = np.unique(
            np.concatenate(chunks, axis=1), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        is_child = parent != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[is_child], nodes[parent[is_child]]], names=["higher", "lower"]
        )

    return edges.mapInArrow(contract_partition, "higher BIGINT, lower BIGINT")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("higher").alias("node"), F.col("lower").alias("neighbour"))
    reverse = F.struct(F.col("lower").alias("node"), F.col("higher").alias("neighbour"))
    return edges.select(F.inline(F.array(forward, reverse)))


def _non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with degree > 1 and a lower neighbour. If empty, every component is a star."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return degrees.filter((F.col("degree") > 1) & (F.col("lowest") < F.col("node")))


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("higher").alias("node")).agg(
        F.min("lower").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _lowest_neighbours(edges), F.col("lower") == F.col("node"), "left"
    )
    return joined.select(
        "higher", F.coalesce("lowest", "lower").alias("lower")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    joined = edges.join(_lowest_neighbours(edges), F.col("higher") == F.col("node"))
    source = F.when(F.col("lower") == F.col("lowest"), F.col("higher")).otherwise(
        F.col("lower")
    )
    return joined.select(
        source.alias("higher"), F.col("lowest").alias("lower")
    ).distinct()
