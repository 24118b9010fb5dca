"""Speed radar variants: average speed, section control, per-zone radars and speed limit sweeps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import concat_sorted, format_sorted_list
from milepost.functions.arithmetic import safe_subtract, floor_div, window_start
from milepost.functions.predicates import all_of, faster_than, in_segments
from milepost.operators.timeline import gap_at_most
from milepost.plans.core.radar import (
    STANDARD_RADAR,
    Radar,
    merge_per_second_lists,
    build_per_second_lists,
)
from milepost.plans.histories import history_by_arrival
from milepost.road import FEET_PER_MILE, HOUR, LAST_SEGMENT
from milepost.sources.scratch import create_scratch_path
from milepost.sources.sinks import require_new_paths, write_table
from milepost.sources.tables import read_complete_reports, read_table

CANDIDATE_LIMITS = range(50, 101, 5)

_IDS_PER_BUCKET = 2**16
_ZONE_SETTINGS = (
    "dir",
    "start_segment",
    "end_segment",
    "speed_limit",
    "window_seconds",
)


def list_average_speeders(reports: DataFrame, radar: Radar) -> DataFrame:
    """List the vehicles whose exact mean speed exceeds the limit, per window and expressway.

    Vehicle ids are distinct and in ascending order. They are bucketed by range, sorted within
    each bucket and then concatenated.
    """
    keys = ("window_start", "xway")
    vehicles = (
        reports.filter(radar.watches())
        .groupBy(window_start(radar.window_seconds), "xway", "vid")
        .agg((F.sum("speed") > radar.speed_limit * F.count("*")).alias("speeding"))
    )
    buckets = vehicles.groupBy(
        floor_div("vid", _IDS_PER_BUCKET).alias("piece"), *keys
    ).agg(
        F.count_if("speeding").alias("n_vehicles"),
        F.count("*").alias("n_seen"),
        concat_sorted(F.when(F.col("speeding"), F.col("vid")), "vid").alias("vids"),
    )
    speeder_lists = buckets.groupBy(*keys).agg(
        F.sum("n_vehicles").alias("n_vehicles"),
        F.sum("n_seen").alias("n_seen"),
        format_sorted_list(F.nullif("vids", F.lit("")), "piece").alias("vids"),
    )
    return speeder_lists.filter(F.col("n_vehicles") > 0)


def find_speeding_passages(
    reports: DataFrame, radar: Radar, *, max_gap: int = 120, min_seconds: int = 60
) -> DataFrame:
    """Find passages through the radar's section whose distance over time exceeds the limit.

    This detects tags that underreport their speed. A passage ends at a gap of more than `max_gap`
    seconds. Passages shorter than `min_seconds` are ignored.
    """
    monitored_reports = reports.filter(radar.watches())
    history = history_by_arrival(
        monitored_reports, "pos", "speed", keys=("vid", "xway")
    )
    feet = safe_subtract("last.pos", "first.pos")
    seconds = safe_subtract("last.time", "first.time")
    is_speeding = feet * HOUR > seconds * FEET_PER_MILE * radar.speed_limit
    return (
        history.runs(gap_at_most(max_gap), maxima=["speed"])
        .filter((seconds >= min_seconds) & is_speeding)
        .select(
            "vid",
            "xway",
            F.col("first.time").alias("start_time"),
            F.col("last.time").alias("end_time"),
            feet.alias("distance_ft"),
            F.try_divide(feet * HOUR, seconds * FEET_PER_MILE).alias("section_speed"),
            F.col("max_speed").alias("max_reported"),
        )
    )


def _zone_skip_reason() -> Column:
    has_all_settings = all_of(F.col(name).isNotNull() for name in _ZONE_SETTINGS)
    return F.when(~has_all_settings, "missing_setting").when(
        F.col("window_seconds") <= 0, "empty_window"
    )


def find_invalid_zones(zones: DataFrame) -> DataFrame:
    """Return the zones with invalid settings, adding a `reason` column."""
    return zones.withColumn("reason", _zone_skip_reason()).filter(
        F.col("reason").isNotNull()
    )


def list_zone_speeders(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """List speeders for all valid zones in one scan. A report counts in every zone it matches."""

    def clamp_segment(segment_col: str) -> Column:
        """Clamp out-of-range segments to one join key per road end, bounding the keys per zone."""
        return F.greatest(F.lit(-1), F.least(segment_col, F.lit(LAST_SEGMENT + 1)))

    zone_miles = (
        zones.filter(
            _zone_skip_reason().isNull()
            & (F.col("start_segment") <= F.col("end_segment"))
        )
        .withColumnRenamed("xway", "zone_xway")
        .withColumn(
            "mile",
            F.explode(
                F.sequence(clamp_segment("start_segment"), clamp_segment("end_segment"))
            ),
        )
    )
    hits = (
        reports.withColumn("mile", clamp_segment("seg"))
        .join(zone_miles, ["dir", "mile"])
        .filter(F.col("zone_xway").isNull() | (F.col("zone_xway") == F.col("xway")))
        .filter(in_segments(F.col("start_segment"), F.col("end_segment")))
        .filter(faster_than(F.col("speed_limit")))
    )
    by_second = hits.groupBy("time", "zone_id", "xway", window_start("window_seconds"))
    return merge_per_second_lists(
        build_per_second_lists(by_second), "zone_id", "xway", "window_start"
    )


def run_zone_radars(
    reports: DataFrame, zones: DataFrame, hits_path: str, skipped_path: str
) -> DataFrame:
    """Write invalid zones to `skipped_path` and the hit lists of valid zones to `hits_path`."""
    require_new_paths(reports.sparkSession, hits_path, skipped_path)
    write_table(find_invalid_zones(zones), skipped_path)
    return write_table(list_zone_speeders(reports, zones), hits_path)


def sweep_limits(
    reports: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the reports and vehicles exceeding each candidate limit, per carriageway.

    Each limit is aggregated as a column and unpivoted at the end, to avoid exploding the reports.
    """
    columns_by_limit = {limit: f"above_{index}" for index, limit in enumerate(limits)}
    vehicles = reports.groupBy("xway", "dir", "vid").agg(
        *(
            F.count_if(faster_than(limit)).alias(name)
            for limit, name in columns_by_limit.items()
        )
    )
    limit_stats = [
        F.struct(
            F.lit(limit).alias("speed_limit"),
            F.sum(name).alias("n_reports"),
            F.count_if(F.col(name) > 0).alias("n_vehicles"),
            (F.count_if(F.col(name) > 0) / F.count("*")).alias("vehicle_share"),
        )
        for limit, name in columns_by_limit.items()
    ]
    carriageways = vehicles.groupBy("xway", "dir").agg(
        F.array(*limit_stats).alias("outcomes")
    )
    return carriageways.select("xway", "dir", F.inline("outcomes"))


def average_speed_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard radar, listing the distinct vehicles whose mean speed exceeds the limit."""
    return list_average_speeders(read_complete_reports(spark, data_dir), STANDARD_RADAR)


def section_speed_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speeding passages in the standard radar's section, regardless of reported speed."""
    return find_speeding_passages(
        read_complete_reports(spark, data_dir), STANDARD_RADAR
    )


def radar_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hit lists for all configured zones, each with its own section, limit and window."""
    output_dir = create_scratch_path(spark, "zones")
    reports = read_complete_reports(spark, data_dir)
    zones = read_table(spark, data_dir, "radar_zones")
    return run_zone_radars(
        reports, zones, f"{output_dir}/hits", f"{output_dir}/skipped"
    )


def radar_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count speeding reports and vehicles per carriageway for candidate limits from 50 to 100."""
    return sweep_limits(read_complete_reports(spark, data_dir))
