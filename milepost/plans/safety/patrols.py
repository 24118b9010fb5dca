"""Shortest travel times from patrol depots to each segment, based on observed traffic speeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import average_speed
from milepost.functions.arithmetic import floor_div
from milepost.functions.predicates import in_travel_lane
from milepost.operators.paths import nearest_origins
from milepost.road import FEET_PER_MILE, HOUR, SEGMENT_KEYS
from milepost.sources.scratch import ScratchTable
from milepost.sources.tables import read_complete_reports, read_table

# Patrol speeds in mph: the minimum in any jam, and the fallback for segments with no observations.
CRAWLING_SPEED = 5
DEFAULT_SPEED = 60

# The shortest-path search uses tiles of this many miles by this many adjacent expressways.
_TILE_SIZE = 32


def compute_response_times(
    reports: DataFrame, segments: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute each segment's minimum `travel_seconds` from a depot, and that `depot_segment`.

    Both are null for unreachable segments. Ties are broken by the lowest depot id.
    """
    nodes = segments.select(
        F.col("segment_id").alias("node"), _tile_key(), "has_depot", *SEGMENT_KEYS
    )
    with ScratchTable(
        _build_weighted_edges(reports, nodes, links), "timed-links"
    ) as edges:
        nearest_depots = nearest_origins(edges, nodes.filter("has_depot"))
    reachable = nearest_depots.toDF("segment_id", "travel_seconds", "depot_segment")
    return segments.select("segment_id").join(reachable, "segment_id", "left")


def _tile_key() -> Column:
    return F.xxhash64(
        floor_div("xway", _TILE_SIZE), floor_div("seg", _TILE_SIZE)
    ).alias("region")


def _build_weighted_edges(
    reports: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Weight each valid link by its travel seconds at the source segment's speed, rounded up."""
    avg_speeds = (
        reports.filter(in_travel_lane()).groupBy(*SEGMENT_KEYS).agg(average_speed())
    )
    speed = F.greatest(
        F.coalesce("avg_speed", F.lit(DEFAULT_SPEED)), F.lit(CRAWLING_SPEED)
    )
    sources = nodes.join(avg_speeds, list(SEGMENT_KEYS), "left").select(
        "node", "region", speed.cast("long")
    )
    targets = nodes.select("node", "region")
    length_ft = F.col("length_ft").cast("long")
    travel_seconds = -floor_div(-length_ft * HOUR, F.col("speed") * FEET_PER_MILE)
    return (
        links.filter(length_ft > 0)
        .withColumnsRenamed({"from_segment": "source", "to_segment": "target"})
        .join(sources.toDF("source", "source_region", "speed"), "source")
        .join(targets.toDF("target", "target_region"), "target")
        .select(
            "source",
            "source_region",
            "target",
            "target_region",
            travel_seconds.alias("cost"),
        )
    )


def patrol_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each segment's nearest depot and the travel time from it in seconds."""
    return compute_response_times(
        read_complete_reports(spark, data_dir),
        read_table(spark, data_dir, "road_segments"),
        read_table(spark, data_dir, "road_links"),
    )
