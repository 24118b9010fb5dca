"""Traffic volume per exit. An exit is the exit lane of one segment of one carriageway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.aggregates import report_count
from milepost.functions.arithmetic import hour_no
from milepost.functions.predicates import in_exit_lane
from milepost.road import HOUR, SEGMENT_KEYS
from milepost.sources.tables import read_complete_reports


def count_vehicles_per_exit(reports: DataFrame) -> DataFrame:
    """Count distinct vehicles per exit and hour.

    Each row includes the previous hour's count and the exit's rank within its expressway.
    """
    hourly_counts = (
        reports.filter(in_exit_lane())
        .groupBy(hour_no(), *SEGMENT_KEYS)
        .agg(F.count_distinct("vid").alias("n_vehicles"), report_count())
    )
    previous_hour_window = (
        Window.partitionBy(*SEGMENT_KEYS).orderBy("hour_no").rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("xway", "hour_no").orderBy(F.desc("n_vehicles"))
    return hourly_counts.select(
        "*",
        F.coalesce(F.sum("n_vehicles").over(previous_hour_window), F.lit(0)).alias(
            "n_previous"
        ),
        F.rank().over(rank_window).alias("busy_rank"),
    )


def find_peak_hours(reports: DataFrame) -> DataFrame:
    """Find each exit's peak report count over a sliding 60-minute window and over clock hours.

    A window starting at a given second covers the rest of its clock hour and the next hour up to
    the same offset. Each per-second count is therefore assigned to two pairs of consecutive hours,
    and running sums over a pair give all the window totals. Each pair's partition has at most
    7,200 rows, regardless of traffic volume.
    """
    per_second_counts = (
        reports.filter(in_exit_lane()).groupBy(*SEGMENT_KEYS, "time").count()
    )
    hour_pairs = per_second_counts.withColumn(
        "hours_back", F.explode(F.lit([0, 1]))
    ).select(
        *SEGMENT_KEYS,
        "time",
        (hour_no() - F.col("hours_back")).alias("pair"),
        (F.col("count") * (1 - F.col("hours_back"))).alias("in_first"),
        (F.col("count") * F.col("hours_back")).alias("in_second"),
    )

    pair_window = Window.partitionBy(*SEGMENT_KEYS, "pair").orderBy(
        F.pmod("time", F.lit(HOUR)), "time"
    )
    full_frame = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    clock_hour_total = F.sum("in_first").over(full_frame)
    running_delta = F.coalesce(
        F.sum(F.col("in_second") - F.col("in_first")).over(preceding_frame), F.lit(0)
    )
    sliding_totals = hour_pairs.withColumns(
        {"clock_hour": clock_hour_total, "ahead": clock_hour_total + running_delta}
    )
    return (
        sliding_totals.filter(F.col("in_first") > 0)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.min_by("time", F.struct(-F.col("ahead"), "time")).alias("peak_start"),
            F.max("ahead").alias("peak_reports"),
            F.max("clock_hour").alias("clock_peak"),
            F.sum("in_first").alias("n_reports"),
        )
    )


def exit_vehicles_by_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles using each exit per hour."""
    return count_vehicles_per_exit(read_complete_reports(spark, data_dir))


def peak_exit_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each exit's peak hour with a sliding window, as fixed clock hours can understate it."""
    return find_peak_hours(read_complete_reports(spark, data_dir))
