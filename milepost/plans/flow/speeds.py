"""Speed statistics per segment and carriageway, for setting limits and planning capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.predicates import faster_than, in_travel_lane
from milepost.plans.cells import SLOT_SECONDS, traffic_cells
from milepost.plans.enforcement.offences import with_posted_speed_limit
from milepost.road import SEGMENT_KEYS, REPORT_INTERVAL
from milepost.sources.tables import read_complete_reports, read_table


def compute_speed_percentiles(
    reports: DataFrame, segments: DataFrame, percents: Sequence[int] = (15, 50, 85)
) -> DataFrame:
    """Compute exact travel-lane speed percentiles per segment and count reports above its limit.

    Percentiles use the nearest-rank method: the lowest reported speed with at least that share of
    reports at or below it. They are computed from a histogram, so a segment has one row per
    distinct speed, regardless of traffic volume.
    """
    histogram = reports.filter(in_travel_lane()).groupBy(*SEGMENT_KEYS, "speed").count()
    segment_window = Window.partitionBy(*SEGMENT_KEYS)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(segment_window.orderBy("speed")),
            "total": F.sum("count").over(segment_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("up_to") * 100 >= F.col("total") * percent
        return F.min(F.when(reaches_percentile, F.col("speed"))).alias(f"p{percent}")

    above_limit = faster_than(F.col("speed_limit")).cast("long")
    return (
        with_posted_speed_limit(cumulative, segments)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum("count").alias("n_reports"),
            *map(percentile, percents),
            F.max("speed_limit").alias("speed_limit"),
            F.sum(F.col("count") * above_limit).alias("n_above"),
        )
    )


def fit_speed_density_regression(reports: DataFrame) -> DataFrame:
    """Fit `speed = free_speed + slope * density` by least squares for each carriageway.

    Each traffic cell is one data point, with density in vehicles per mile. Carriageways with
    constant density are dropped because the fit is undefined.
    """
    density = F.col("n_reports") / (SLOT_SECONDS // REPORT_INTERVAL)
    return (
        traffic_cells(reports)
        .groupBy("xway", "dir")
        .agg(
            F.count("*").alias("n_cells"),
            F.regr_intercept("mean_speed", density).alias("free_speed"),
            F.regr_slope("mean_speed", density).alias("slope"),
            (F.min("n_reports") < F.max("n_reports")).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )


def segment_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's 15th, 50th and 85th percentile speeds and its posted limit."""
    segments = read_table(spark, data_dir, "road_segments")
    return compute_speed_percentiles(read_complete_reports(spark, data_dir), segments)


def fit_speed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the speed-density slope and free-flow speed of each carriageway."""
    return fit_speed_density_regression(read_complete_reports(spark, data_dir))
