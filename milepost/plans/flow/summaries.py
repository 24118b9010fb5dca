"""Dashboard tables that cover the whole network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.aggregates import report_count, truncated_mean_speed
from milepost.functions.arithmetic import hour_no
from milepost.functions.predicates import faster_than, in_exit_lane
from milepost.operators.shuffles import task_count
from milepost.plans.core.averages import (
    STANDARD_SEGMENT,
    fastest_per_expressway,
    segment_averages,
)
from milepost.plans.core.radar import STANDARD_RADAR, Radar
from milepost.road import SEGMENT_KEYS
from milepost.sources.scratch import materialize, create_scratch_path
from milepost.sources.sinks import write_table
from milepost.sources.tables import read_complete_reports

_ADDITIVE_METRICS = ("n_reports", "n_exit", "n_fast", "speeds")
_SEGMENT_GROUPING_SETS = [[*SEGMENT_KEYS], ["hour_no", *SEGMENT_KEYS]]
_COARSE_GROUPING_SETS = [
    [*hourly, *area]
    for area in ([], ["xway"], ["xway", "dir"])
    for hourly in ([], ["hour_no"])
]


def summarise_expressways(reports: DataFrame, radar: Radar, segment: int) -> DataFrame:
    """Count reports, exit-lane reports and radar hits per hour and expressway.

    Each row also includes the fastest vehicle in `segment`, if any.
    """
    counts = reports.groupBy(hour_no(), "xway").agg(
        report_count(),
        F.count_if(in_exit_lane()).alias("n_exit"),
        F.count_if(radar.catches()).alias("n_radar"),
    )
    fastest_vehicles = fastest_per_expressway(
        segment_averages(reports, segment)
    ).select(
        F.col("window_no").alias("hour_no"),
        "xway",
        "n_averaged",
        F.col("vid").alias("fastest_vid"),
        F.col("avg_speed").alias("fastest_speed"),
    )
    return counts.join(fastest_vehicles, ["hour_no", "xway"], "left").fillna(
        0, ["n_averaged"]
    )


def roll_up_traffic(reports: DataFrame, speed_threshold: int = 60) -> DataFrame:
    """Roll up traffic by segment, direction, expressway and network, hourly and over all hours.

    Columns outside a row's grouping set are null. Exact distinct vehicle counts require shuffling
    a row per vehicle and segment. Additive metrics are pre-aggregated in a separate scan to keep
    them out of those shuffles.
    """
    totals = materialize(_aggregate_totals(reports, speed_threshold), "totals")
    # The maximum is the grand total: the whole network over all hours.
    (n_reports,) = totals.agg(F.max("n_reports")).first()
    vehicle_counts = _count_distinct_vehicles(reports, n_reports or 0)

    level = (
        F.when(F.col("seg").isNotNull(), "segment")
        .when(F.col("dir").isNotNull(), "direction")
        .when(F.col("xway").isNotNull(), "expressway")
        .otherwise("network")
    )
    return (
        totals.unionByName(vehicle_counts, allowMissingColumns=True)
        .groupBy("hour_no", *SEGMENT_KEYS)
        .agg(*_sum_columns(*_ADDITIVE_METRICS, "n_vehicles"))
        .select(
            level.alias("level"),
            "hour_no",
            *SEGMENT_KEYS,
            "n_reports",
            "n_exit",
            "n_fast",
            truncated_mean_speed("speeds", "n_reports"),
            "n_vehicles",
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_totals(reports: DataFrame, speed_threshold: int) -> DataFrame:
    """Aggregate additive metrics per hour and segment, then roll them up to every grouping set."""
    hourly_segment_totals = reports.groupBy(hour_no(), *SEGMENT_KEYS).agg(
        report_count(),
        F.count_if(in_exit_lane()).alias("n_exit"),
        F.count_if(faster_than(speed_threshold)).alias("n_fast"),
        F.sum("speed").alias("speeds"),
    )
    grouping_sets = _SEGMENT_GROUPING_SETS + _COARSE_GROUPING_SETS
    return hourly_segment_totals.groupingSets(
        grouping_sets, "hour_no", *SEGMENT_KEYS
    ).agg(*_sum_columns(*_ADDITIVE_METRICS))


def _count_distinct_vehicles(reports: DataFrame, n_reports: int) -> DataFrame:
    """Return partial `n_vehicles` counts that sum to each group's distinct vehicle count."""
    # Deduplicate first to limit skew: even a pooled id sends a task one row per hour and segment.
    visits = reports.select(hour_no(), *SEGMENT_KEYS, "vid").distinct()
    # Size for up to one visit per report. A task holds its visits twice: sorted and grouped.
    n_tasks = task_count(reports.sparkSession, 2 * n_reports)
    # Co-locate a vehicle's segments so partial aggregation merges them in the coarse grouping sets.
    visits = visits.repartition(n_tasks, "vid", "xway", "dir")
    visit_no = F.row_number().over(
        Window.partitionBy("vid", *SEGMENT_KEYS).orderBy("hour_no")
    )

    # Segment-level sets count every visit per hour, and only each vehicle's first over all hours.
    # Coarse grouping sets emit one row per vehicle.
    grouping_sets = _SEGMENT_GROUPING_SETS + [
        [*keys, "vid"] for keys in _COARSE_GROUPING_SETS
    ]
    n_vehicles = (
        F.when(F.grouping("vid") == 0, 1)
        .when(F.grouping("hour_no") == 0, F.count("*"))
        .otherwise(F.count_if(F.col("visit_no") == 1))
    )
    return (
        visits.withColumn("visit_no", visit_no)
        .groupingSets(grouping_sets, "hour_no", *SEGMENT_KEYS, "vid")
        .agg(n_vehicles.alias("n_vehicles"))
        .drop("vid")
    )


def hourly_expressway_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one hourly table of exit counts, radar hits and fastest vehicles."""
    reports = read_complete_reports(spark, data_dir)
    summary = summarise_expressways(reports, STANDARD_RADAR, STANDARD_SEGMENT)
    return write_table(summary, f"{create_scratch_path(spark, 'summary')}/hours")


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reports, exits, speed and vehicles at every level from segment to network."""
    return roll_up_traffic(read_complete_reports(spark, data_dir))
