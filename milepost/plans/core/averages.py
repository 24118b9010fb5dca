"""Hourly average speed per vehicle and segment, and the fastest vehicle per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.aggregates import (
    average_speed,
    first_time,
    first_report_value,
    report_count,
)
from milepost.functions.predicates import in_segment
from milepost.operators.windows import WindowGrouping, tumbling
from milepost.road import HOUR

AVERAGE_SCHEMA = "vid INT, xway INT, avg_speed INT"
STANDARD_SEGMENT = 10


def hourly_averages(
    reports: DataFrame, by_window: WindowGrouping = tumbling
) -> DataFrame:
    """Compute average speed per vehicle, segment and hour (`window_no`).

    All lanes and directions are included. A vehicle seen on two expressways gets one combined
    average, attributed to the `xway` of its first report.
    """
    return by_window(reports, HOUR, "vid", "seg").agg(
        first_time(), first_report_value("xway"), average_speed(), report_count()
    )


def segment_averages(
    reports: DataFrame, segment: int, by_window: WindowGrouping = tumbling
) -> DataFrame:
    """Compute the hourly averages for one segment."""
    return hourly_averages(reports.filter(in_segment(segment)), by_window)


def fastest_first() -> list[Column]:
    """Return sort keys that rank by highest average, then earliest report, then lowest id."""
    return [
        (-F.col("avg_speed").cast("long")).alias("slowness"),
        F.col("first_time"),
        F.col("vid"),
    ]


def fastest() -> Column:
    """Aggregate a group to its top-ranked average, as a struct with `vid` and `avg_speed`."""
    return F.min(F.struct(*fastest_first(), "avg_speed"))


def fastest_per_expressway(averages: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the fastest vehicle attributed to each expressway in each hour."""
    return averages.groupBy("window_no", "xway", *extra_keys).agg(
        fastest()["vid"].alias("vid"),
        fastest()["avg_speed"].alias("avg_speed"),
        F.count("*").alias("n_averaged"),
    )


def select_published_columns(averages: DataFrame) -> DataFrame:
    """Select the output columns. The hour is omitted, so duplicate rows are possible."""
    return averages.select("vid", "xway", "avg_speed")
