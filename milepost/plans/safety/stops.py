"""Detection of vehicles stopped in a travel lane, and of overlapping stops at one position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_div, hour_no
from milepost.functions.predicates import in_travel_lane
from milepost.operators.timeline import Timeline, gap_at_most
from milepost.road import HOUR, REPORT_INTERVAL
from milepost.sources.scratch import ScratchTable, materialize
from milepost.sources.tables import read_complete_reports

POSITION_KEYS = ("xway", "dir", "lane", "pos")

# A stop needs at least this many distinct timestamps at one position, with no gap longer than this.
STOP_MIN_TIMES = 4
STOP_MAX_GAP = 2 * REPORT_INTERVAL


def find_stops(reports: DataFrame) -> DataFrame:
    """Return each stop's `vid`, position, `start_time` and `end_time`, ignoring reported speed."""
    with ScratchTable(_find_candidate_stop_times(reports), "stop-times") as candidates:
        timeline = Timeline(candidates, ["vid", *POSITION_KEYS], ["time"])
        stops = timeline.runs(
            gap_at_most(STOP_MAX_GAP), min_rows=STOP_MIN_TIMES
        ).select(
            "vid",
            *POSITION_KEYS,
            F.col("first.time").alias("start_time"),
            F.col("last.time").alias("end_time"),
        )
        return materialize(stops, "stops")


def _find_candidate_stop_times(reports: DataFrame) -> DataFrame:
    """Return distinct timestamps per vehicle and position, pruning most that cannot be in a stop.

    Timestamps are collected per hour to bound the set size. A set too small for a stop is kept
    only if a stop could extend into the previous or next hour.
    """
    hourly_times = (
        reports.filter(in_travel_lane())
        .groupBy("pos", "vid", "xway", "dir", "lane", hour_no())
        .agg(F.collect_set("time").alias("times"))
    )
    has_min_times = F.size("times") >= STOP_MIN_TIMES
    near_hour_start = F.pmod(F.array_min("times"), F.lit(HOUR)) < STOP_MAX_GAP
    near_hour_end = F.pmod(F.array_max("times"), F.lit(HOUR)) >= HOUR - STOP_MAX_GAP
    return hourly_times.filter(has_min_times | near_hour_start | near_hour_end).select(
        "vid", *POSITION_KEYS, F.explode("times").alias("time")
    )


def find_overlapping_stops(stops: DataFrame) -> DataFrame:
    """Return one row per pair of overlapping stops at one position, with the overlap interval.

    When two stops overlap, one starts during the other. Each stop is therefore joined only to
    those active in the one-minute bucket where it starts, not to every stop at that position.
    """
    start_bucket, end_bucket = (
        floor_div(name, STOP_MAX_GAP) for name in ("start_time", "end_time")
    )
    stop = F.struct("start_time", "vid", "end_time")
    starting_stops = stops.select(
        *POSITION_KEYS, start_bucket.alias("step"), stop.alias("later")
    )
    active_stops = stops.select(
        *POSITION_KEYS,
        F.explode(F.sequence(start_bucket, end_bucket)).alias("step"),
        stop.alias("earlier"),
    )
    return (
        starting_stops.join(active_stops, [*POSITION_KEYS, "step"])
        .filter(F.col("earlier") < F.col("later"))
        .filter(F.col("later.start_time") <= F.col("earlier.end_time"))
        .select(
            *POSITION_KEYS,
            F.least("earlier.vid", "later.vid").alias("vid_a"),
            F.greatest("earlier.vid", "later.vid").alias("vid_b"),
            "later.start_time",
            F.least("earlier.end_time", "later.end_time").alias("end_time"),
        )
    )


def collision_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles stopped at the same travel-lane position at the same time."""
    return find_overlapping_stops(find_stops(read_complete_reports(spark, data_dir)))
