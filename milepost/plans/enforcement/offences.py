"""Detect reports above their segment's posted limit and aggregate them by vehicle and fleet.

Joins to the road reference tables have no broadcast hint. The planner broadcasts a table while
its file size is below the session's broadcast threshold, and uses a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import report_count
from milepost.functions.arithmetic import safe_subtract, floor_div
from milepost.functions.labels import normalize_label
from milepost.functions.predicates import faster_than
from milepost.road import SEGMENT_KEYS
from milepost.sources.tables import read_complete_reports, read_table


def with_posted_speed_limit(reports: DataFrame, segments: DataFrame) -> DataFrame:
    """Add `speed_limit`, which is null where the segment or its limit is unknown."""
    return reports.join(
        segments.select(*SEGMENT_KEYS, "speed_limit"), list(SEGMENT_KEYS), "left"
    )


def filter_above_posted_limit(reports: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the reports above the posted `speed_limit`. Also supports streaming DataFrames."""
    return with_posted_speed_limit(reports, segments).filter(
        faster_than(F.col("speed_limit"))
    )


def find_repeat_offenders(
    offences: DataFrame,
    vehicles: DataFrame,
    *,
    window_seconds: int = 1800,
    min_windows: int = 3,
) -> DataFrame:
    """Return the worst offence and plate of vehicles speeding in at least `min_windows` windows."""
    excess_speed = safe_subtract("speed", "speed_limit")
    # Single sort key within a window: highest excess speed, with ties broken by earliest time.
    severity = excess_speed * window_seconds - F.pmod("time", F.lit(window_seconds))
    window_stats = offences.groupBy("vid", floor_div("time", window_seconds)).agg(
        F.count("*").alias("n_offences"),
        F.max(excess_speed).alias("excess"),
        F.max_by("time", severity).alias("time"),
    )
    offenders = window_stats.groupBy("vid").agg(
        F.count("*").alias("n_windows"),
        F.sum("n_offences").alias("n_offences"),
        F.max("excess").alias("max_excess"),
        F.min_by("time", F.struct(-F.col("excess"), "time")).alias("worst_time"),
    )
    registry = vehicles.select("vid", F.lit(True).alias("registered"), "plate")
    return (
        offenders.filter(F.col("n_windows") >= min_windows)
        .join(registry, "vid", "left")
        .fillna(False, ["registered"])
    )


def score_fleets(
    reports: DataFrame, segments: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute speeding metrics per fleet and vehicle class from reports with a known limit.

    Reports are pre-aggregated to one row per vehicle, so a shared id cannot skew the join.
    """
    vehicle_stats = (
        with_posted_speed_limit(reports, segments)
        .filter(F.col("speed_limit").isNotNull())
        .groupBy("vid")
        .agg(
            report_count(),
            F.count_if(faster_than(F.col("speed_limit"))).alias("n_speeding"),
        )
    )
    vehicle_class = F.coalesce(normalize_label("vehicle_class"), F.lit("unknown"))
    return (
        vehicles.filter(F.col("fleet_id").isNotNull())
        .join(vehicle_stats, "vid", "left")
        .fillna(0, ["n_reports", "n_speeding"])
        .groupBy("fleet_id", vehicle_class.alias("vehicle_class"))
        .agg(
            F.count("*").alias("n_vehicles"),
            F.sum("n_reports").alias("n_reports"),
            F.sum("n_speeding").alias("n_speeding"),
            F.count_if(F.col("n_speeding") > 0).alias("n_speeders"),
        )
        .withColumn("speeding_share", F.try_divide("n_speeding", "n_reports"))
    )


def repeat_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that exceeded posted limits in three or more 30-minute windows."""
    segments = read_table(spark, data_dir, "road_segments")
    offences = filter_above_posted_limit(
        read_complete_reports(spark, data_dir), segments
    )
    return find_repeat_offenders(offences, read_table(spark, data_dir, "vehicles"))


def fleet_speeding_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each fleet and vehicle class exceeds posted limits."""
    return score_fleets(
        read_complete_reports(spark, data_dir),
        read_table(spark, data_dir, "road_segments"),
        read_table(spark, data_dir, "vehicles"),
    )
