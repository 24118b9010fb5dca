"""Imputation of missing speeds by linear interpolation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import safe_subtract, floor_div
from milepost.road import HOUR
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table


def interpolate_speeds(archive: DataFrame, tolerance: int = 120) -> DataFrame:
    """Return one row per report with a null speed, with `n_anchors` and an imputed `filled_speed`.

    Anchors are the vehicle's nearest preceding and following reports with a non-null speed, within
    `tolerance` seconds. With two anchors the speed is linearly interpolated, with one it is copied
    from that anchor, and with none it stays null.
    """
    valid = archive.filter(F.col("vid").isNotNull() & F.col("time").isNotNull())
    reports = valid.select(
        "seq", "vid", "time", "speed", floor_div("time", tolerance).alias("span")
    )
    has_speed = F.col("speed").isNotNull()
    gaps = materialize(reports.filter(~has_speed).distinct(), "speed-gaps")

    # Null speeds are rare, so prefilter to reports in the same or an adjacent time bucket.
    bucket = F.col("span")
    gap_buckets = gaps.select(
        "vid", F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("span")
    )
    candidates = reports.join(gap_buckets.distinct(), ["vid", "span"], "left_semi")
    speeds_by_second = candidates.groupBy("vid", "time").agg(
        F.min_by("speed", F.when(has_speed, F.col("seq"))).alias("speed"),
        F.bool_or(~has_speed).alias("wanted"),
    )

    before, after = F.col("before"), F.col("after")
    has_two_anchors = before["time"] < after["time"]
    fraction = safe_subtract("time", before["time"]) / safe_subtract(
        after["time"], before["time"]
    )
    interpolated = (
        before["speed"] + safe_subtract(after["speed"], before["speed"]) * fraction
    )
    fallback = F.coalesce(before["speed"], after["speed"])
    estimates = _with_anchors(speeds_by_second, tolerance).select(
        "vid",
        "time",
        F.when(has_two_anchors, 2)
        .otherwise(fallback.isNotNull().cast("int"))
        .alias("n_anchors"),
        F.when(has_two_anchors, interpolated).otherwise(fallback).alias("filled_speed"),
    )
    filled = gaps.join(estimates, ["vid", "time"])
    return filled.select("seq", "vid", "time", "n_anchors", "filled_speed")


def _with_anchors(speeds_by_second: DataFrame, tolerance: int) -> DataFrame:
    """Return the rows that need imputation, with their `before` and `after` anchors.

    The window is partitioned by vehicle and hour, with `tolerance` seconds of overlap on each
    side, so a task never sorts much more than 3,600 rows of one vehicle.
    """
    hour = floor_div("time", HOUR)
    second = F.pmod("time", F.lit(HOUR))
    overlapping_hours = F.sequence(
        hour + floor_div(second - tolerance, HOUR),
        hour + floor_div(second + tolerance, HOUR),
    )
    anchor = F.when(F.col("speed").isNotNull(), F.struct("time", "speed"))
    window = Window.partitionBy("vid", "block").orderBy("time")

    def get_nearest_anchor(neighbour: Column) -> Column:
        nearest = F.coalesce(anchor, neighbour.over(window))
        return F.when(
            F.abs(safe_subtract("time", nearest["time"])) <= tolerance, nearest
        )

    return (
        speeds_by_second.withColumn("block", F.explode(overlapping_hours))
        .withColumn("anchor", anchor)
        .withColumn("before", get_nearest_anchor(F.expr("lag(anchor) IGNORE NULLS")))
        .withColumn("after", get_nearest_anchor(F.expr("lead(anchor) IGNORE NULLS")))
        .filter(F.col("wanted") & (F.col("block") == hour))
    )


def fill_missing_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing speeds in the archive from the same vehicle's neighbouring reports."""
    return interpolate_speeds(read_table(spark, data_dir, "position_reports"))
