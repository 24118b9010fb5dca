"""Estimation of lost reports from gaps in each tag's fixed reporting schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import safe_subtract, floor_div, hour_no
from milepost.operators.timeline import (
    Timeline,
    diff_from_previous,
    previous,
    unchanged,
)
from milepost.plans.histories import history_by_second, is_plausible_step
from milepost.road import ENTRY_LANE, EXIT_LANE, HOUR, MINUTE, REPORT_INTERVAL
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_complete_reports

# During any gap within a trip, assume the vehicle stops for at most this long and otherwise moves
# at no less than this speed.
_MAX_STOP_SECONDS = 10 * MINUTE
_CREEPING_FEET_PER_SECOND = 4
# Minimum number of interrupted vehicles for an outage. Fewer may be chance or corrupt timestamps.
_MIN_INTERRUPTED = 3


def estimate_losses(reports: DataFrame) -> DataFrame:
    """Count received mid-trip reports and estimate lost reports, per hour and expressway.

    A trip continues while the vehicle stays on its carriageway, uses no ramp and covers a
    plausible distance. A step spanning three reporting intervals implies two lost reports.

    An outage is an expressway-wide feed gap that interrupts several vehicles mid-trip. Vehicles
    first seen mid-trip right after it entered during the outage, and about as many exited, so each
    one is counted as one vehicle's lost reports over the whole outage.
    """
    steps = materialize(_steps(reports), "steps")
    trip_steps = steps.filter(F.isnotnull("silent_for"))
    unmatched = steps.filter(
        F.isnull("silent_for") & (F.col("lane") != ENTRY_LANE)
    ).drop("silent_for")
    post_outage_steps = unmatched.join(_find_outage_ends(reports), ["xway", "time"])
    return (
        _allocate_missing_by_hour(trip_steps.unionByName(post_outage_steps))
        .groupBy("hour_no", "xway")
        .agg(
            F.count_if("is_own_hour").alias("n_received"),
            F.sum("n_lost").alias("n_lost"),
        )
        .withColumn(
            "loss_share", F.col("n_lost") / (F.col("n_lost") + F.col("n_received"))
        )
    )


def _steps(reports: DataFrame) -> DataFrame:
    """Compute `silent_for`, the seconds since the previous report of the same trip, if any."""
    gap_seconds = diff_from_previous("time")
    is_same_trip = (
        unchanged("xway", "dir")
        & (previous("lane") != EXIT_LANE)
        & (F.col("lane") != ENTRY_LANE)
        & (gap_seconds >= REPORT_INTERVAL // 2)
        & (
            gap_seconds
            <= _MAX_STOP_SECONDS
            + F.abs(diff_from_previous("pos")) / _CREEPING_FEET_PER_SECOND
        )
        & is_plausible_step()
    )
    steps = history_by_second(reports, "xway", "dir", "lane", "pos").steps()
    return steps.select(
        "xway", "time", "lane", F.when(is_same_trip, gap_seconds).alias("silent_for")
    )


def _find_outage_ends(reports: DataFrame) -> DataFrame:
    """Return each second of the first reporting interval after an outage, with the outage length."""
    report_times = materialize(reports.select("xway", "time").distinct(), "heard")
    feed_gaps = (
        Timeline(report_times, ["xway"], ["time"])
        .steps()
        .select(
            "xway",
            F.col("time").alias("end"),
            diff_from_previous("time").alias("length"),
        )
        .filter(F.col("length") > 2 * REPORT_INTERVAL)
    )
    offset = F.explode(F.lit(list(range(REPORT_INTERVAL))))
    gap_offsets = materialize(feed_gaps, "silences").withColumn("delay", offset)
    outages = (
        gap_offsets.withColumn(
            "time", safe_subtract(F.col("end") - F.col("length"), "delay")
        )
        .join(reports.filter(F.col("lane") != EXIT_LANE), ["xway", "time"])
        .groupBy("xway", "end")
        .agg(F.count_distinct("vid").alias("n_cut_off"))
        .filter(F.col("n_cut_off") >= _MIN_INTERRUPTED)
    )
    return gap_offsets.join(outages, ["xway", "end"], "left_semi").select(
        "xway",
        F.try_add("end", "delay").alias("time"),
        F.col("length").alias("silent_for"),
    )


def _allocate_missing_by_hour(gaps: DataFrame) -> DataFrame:
    """Allocate the reports missing before each `time` to the hours in which they were expected."""
    n_missing = (
        floor_div(F.col("silent_for") + REPORT_INTERVAL // 2, REPORT_INTERVAL) - 1
    )
    second_of_hour = F.pmod("time", F.lit(HOUR))
    hour_offset = F.col("hours_back")

    def count_missing_since(hours_back: Column) -> Column:
        n_intervals = floor_div(second_of_hour + hours_back * HOUR, REPORT_INTERVAL)
        return F.greatest(F.least(n_missing, n_intervals), F.lit(0))

    max_hours_back = -floor_div(second_of_hour - n_missing * REPORT_INTERVAL, HOUR)
    return gaps.withColumn(
        "hours_back", F.explode(F.sequence(F.lit(0), max_hours_back))
    ).select(
        (hour_no() - hour_offset).alias("hour_no"),
        "xway",
        (hour_offset == 0).alias("is_own_hour"),
        (count_missing_since(hour_offset) - count_missing_since(hour_offset - 1)).alias(
            "n_lost"
        ),
    )


def lost_report_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rate of lost or incomplete reports, i.e. the undercount in published figures."""
    return estimate_losses(read_complete_reports(spark, data_dir))
