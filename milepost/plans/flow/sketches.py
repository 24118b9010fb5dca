"""Approximate distinct vehicle counts from mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import report_count
from milepost.functions.arithmetic import hour_no
from milepost.sources.scratch import materialize, create_scratch_path
from milepost.sources.sinks import write_table
from milepost.sources.tables import read_complete_reports

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_HLL_BITS = 14
# 2**16 theta hashes: at most 1 MB, with a standard error of 0.4% of a union.
_THETA_BITS = 16


def build_hourly_sketches(reports: DataFrame) -> DataFrame:
    """Compute the exact `n_reports` and a `vehicles` HLL sketch per expressway and hour."""
    return reports.groupBy("xway", hour_no()).agg(
        report_count(), F.hll_sketch_agg("vid", _HLL_BITS).alias("vehicles")
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per expressway and hour, per expressway, per hour and overall.

    Only the output of `build_hourly_sketches` is needed. A vehicle in several sketches counts once.
    """
    by_expressway = F.grouping("xway") == 0
    by_hour = F.grouping("hour_no") == 0
    level = (
        F.when(by_expressway & by_hour, "expressway_hour")
        .when(by_expressway, "expressway")
        .when(by_hour, "hour")
        .otherwise("all")
    )
    return (
        sketches.cube("xway", "hour_no")
        .agg(
            level.alias("level"),
            F.sum("n_reports").alias("n_reports"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("n_vehicles"),
        )
        .select("level", "xway", "hour_no", "n_reports", "n_vehicles")
    )


def estimate_vehicle_overlap(reports: DataFrame) -> DataFrame:
    """Estimate the size of the vehicle union and intersection for each pair of expressways.

    The joins use one theta sketch per expressway, never vehicle or report rows.
    """
    by_expressway = reports.groupBy("xway").agg(
        F.theta_sketch_agg("vid", _THETA_BITS).alias("ids")
    )
    sketches = materialize(by_expressway, "vehicle-sets")
    expressways = sketches.agg(F.sort_array(F.collect_list("xway")).alias("in_order"))
    pairs = expressways.select(
        "in_order", F.posexplode("in_order").alias("n_lower", "xway_b")
    )
    pairs = pairs.select(
        F.explode(F.slice("in_order", 1, "n_lower")).alias("xway_a"), "xway_b"
    )
    return (
        pairs.join(sketches.toDF("xway_a", "a"), "xway_a")
        .join(sketches.toDF("xway_b", "b"), "xway_b")
        .select(
            "xway_a",
            "xway_b",
            F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_BITS)).alias(
                "n_either"
            ),
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_shared"),
        )
    )


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles at four levels from a stored table of hourly sketches."""
    sketches = build_hourly_sketches(read_complete_reports(spark, data_dir))
    return merge_sketches(
        write_table(sketches, f"{create_scratch_path(spark, 'sketches')}/hours")
    )


def approx_shared_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vehicle overlap between each pair of expressways."""
    return estimate_vehicle_overlap(read_complete_reports(spark, data_dir))
