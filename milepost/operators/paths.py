"""Multi-source shortest paths over a graph partitioned by region."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.sources.scratch import ScratchTable

_LABEL_SCHEMA = (
    "node BIGINT, region BIGINT, cost BIGINT, origin BIGINT, pending BOOLEAN"
)


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the `node`, `cost` and `origin` of the shortest path to each reachable node.

    `edges` has `source`, `source_region`, `target`, `target_region` and a positive `cost`;
    `origins` has `node` and `region`; all are 64-bit integers. Ties go to the lowest origin.

    Each iteration runs Dijkstra's algorithm within every region. Improvements that cross a region
    boundary seed the neighbouring region's next iteration, until no label improves. The iteration
    count depends on how many boundaries a path crosses, not on how many edges it has. Each region
    must fit in a single task.
    """
    seeds = origins.select("node", "region", F.lit(0).cast("long"), "node", F.lit(True))
    labels = seeds.toDF("node", "region", "cost", "origin", "pending")
    best = F.min(F.struct("cost", "origin", "pending")).alias("best")
    table = None
    while table is None or not labels.filter("pending").isEmpty():
        candidates = _search_regions(edges, labels.filter("pending"))
        merged = labels.withColumn("pending", F.lit(False)).unionByName(candidates)
        improved = (
            merged.groupBy("node", "region")
            .agg(best)
            .select("node", "region", "best.*")
        )
        previous_table = table
        table = ScratchTable(improved, "paths")
        labels = table.rows
        if previous_table is not None:
            previous_table.discard()
    return labels.select("node", "cost", "origin")


def _search_regions(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Label the nodes reachable from each region's seeds, marking those outside it as pending."""

    def run_dijkstra(region_edges: pa.Table, region_seeds: pa.Table) -> pa.Table:
        out_edges = defaultdict(list)
        for edge in region_edges.to_pylist() if region_seeds.num_rows else []:
            out_edges[edge["source"]].append(edge)
        queue = sorted(
            (seed["cost"], seed["origin"], seed["node"], seed["region"], False)
            for seed in region_seeds.to_pylist()
        )
        labels = {}
        while queue:
            cost, origin, node, region, pending = heapq.heappop(queue)
            if node in labels:
                continue
            labels[node] = dict(
                node=node, region=region, cost=cost, origin=origin, pending=pending
            )
            for edge in out_edges[node]:
                to_region = edge["target_region"]
                item = (
                    cost + edge["cost"],
                    origin,
                    edge["target"],
                    to_region,
                    to_region != region,
                )
                heapq.heappush(queue, item)
        return pa.Table.from_pylist(list(labels.values()), region_seeds.schema)

    by_region = edges.groupBy("source_region").cogroup(seeds.groupBy("region"))
    return by_region.applyInArrow(run_dijkstra, _LABEL_SCHEMA)
