"""High-speed episodes and the fastest vehicles per segment, regardless of posted limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.predicates import faster_than
from milepost.operators.timeline import previous
from milepost.plans.core.averages import fastest_first, hourly_averages
from milepost.plans.histories import history_by_second, is_continuous_step
from milepost.sources.tables import read_complete_reports


def find_episodes(reports: DataFrame, threshold: int = 75) -> DataFrame:
    """Group a vehicle's consecutive reports above `threshold` on one carriageway into episodes."""
    history = history_by_second(reports, "xway", "dir", "seg", "speed")
    episodes = history.runs(
        is_continuous_step() & (previous("speed") > threshold),
        among=faster_than(threshold),
        maxima=["speed"],
    )
    return episodes.select(
        "vid",
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        "first.xway",
        "first.dir",
        F.col("first.seg").alias("start_seg"),
        F.col("last.seg").alias("end_seg"),
        F.col("n_rows").alias("n_reports"),
        "max_speed",
    )


def top_vehicles_by_speed(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` vehicles by average speed per hour, segment and expressway.

    Spark applies the limit on `place` in each task before the shuffle, so even a skewed segment
    shuffles only a few rows per task for the final ranking.
    """
    rank_window = Window.partitionBy("window_no", "seg", "xway").orderBy(
        *fastest_first()
    )
    return (
        hourly_averages(reports)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumnRenamed("window_no", "hour_no")
        .select("hour_no", "seg", "xway", "place", "vid", "avg_speed", "n_reports")
    )


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of continuous driving above 75 mph, each counted as one offence."""
    return find_episodes(read_complete_reports(spark, data_dir))


def fastest_vehicles_all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest vehicles per hour, segment and expressway."""
    return top_vehicles_by_speed(read_complete_reports(spark, data_dir))
