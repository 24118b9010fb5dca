"""Detection of platoons: vehicles that repeatedly follow one another closely at speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import safe_subtract, floor_div
from milepost.functions.predicates import in_travel_lane
from milepost.operators.components import connected_components
from milepost.operators.timeline import Timeline, diff_from_previous
from milepost.sources.scratch import ScratchTable, materialize
from milepost.sources.tables import read_complete_reports

_LANE_TIME_KEYS = ["time", "xway", "dir", "lane"]


def find_platoons(
    reports: DataFrame,
    *,
    min_speed: int = 40,
    max_feet: int = 150,
    min_meetings: int = 5,
) -> DataFrame:
    """Return one row per linked vehicle, with its group's lowest id and size, and its `n_links`.

    An encounter is two vehicles reporting in the same second from the same travel lane, at most
    `max_feet` apart and both at `min_speed` or more. Vehicles are linked if they have encounters
    at `min_meetings` or more distinct times. Each connected component is one group.
    """
    moving = reports.filter(in_travel_lane() & (F.col("speed") >= min_speed))
    with ScratchTable(
        _filter_with_close_neighbour(moving, max_feet), "company"
    ) as candidates:
        frequent_vids = _find_frequent_keys(candidates, ["vid"], min_meetings)
        encounters = _find_encounters(
            candidates.join(frequent_vids, "vid", "left_semi"), max_feet
        )
        edges = materialize(
            _find_frequent_keys(encounters, ["a", "b"], min_meetings), "platoon-links"
        )

    members = connected_components(edges).toDF("vid", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("vid"))
    degrees = endpoints.groupBy("vid").agg(F.count("*").alias("n_links"))
    return (
        members.join(degrees, "vid")
        .join(group_sizes, "group_id")
        .select("vid", "group_id", "group_size", "n_links")
    )


def _filter_with_close_neighbour(reports: DataFrame, max_feet: int) -> DataFrame:
    """Return distinct reports with a neighbour within `max_feet`; only these can form a pair."""
    lane_timeline = Timeline(
        reports.select(*_LANE_TIME_KEYS, "pos", "vid"), _LANE_TIME_KEYS, ["pos", "vid"]
    )
    close_pairs = lane_timeline.steps().filter(diff_from_previous("pos") <= max_feet)
    pair_members = F.inline(F.array("previous", F.struct("pos", "vid")))
    return close_pairs.select(*_LANE_TIME_KEYS, pair_members).distinct()


def _find_encounters(reports: DataFrame, max_feet: int) -> DataFrame:
    """Find encounters (`a`, `b`, `time`) by self-joining on the same or next position bucket."""
    bucket = floor_div("pos", max_feet)
    vehicle = F.struct("vid", "pos")
    followers = reports.select(
        *_LANE_TIME_KEYS,
        F.explode(F.array(bucket, bucket + 1)).alias("strip"),
        vehicle.alias("rear"),
    )
    leaders = reports.select(
        *_LANE_TIME_KEYS, bucket.alias("strip"), vehicle.alias("front")
    )
    return (
        followers.join(leaders, [*_LANE_TIME_KEYS, "strip"])
        .filter(safe_subtract("front.pos", "rear.pos").between(0, max_feet))
        .filter(F.col("front.vid") != F.col("rear.vid"))
        .select(
            F.least("front.vid", "rear.vid").alias("a"),
            F.greatest("front.vid", "rear.vid").alias("b"),
            "time",
        )
    )


def _find_frequent_keys(
    df: DataFrame, keys: list[str], min_distinct_times: int
) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count_distinct("time").alias("n_times"))
    return counts.filter(F.col("n_times") >= min_distinct_times).select(*keys)


def platoon_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tailgaters and racing convoys."""
    return find_platoons(read_complete_reports(spark, data_dir))
