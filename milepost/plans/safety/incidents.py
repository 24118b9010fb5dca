"""Analysis of logged incidents: impact on traffic speed and approaching vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.labels import normalize_label
from milepost.functions.predicates import in_exit_lane, in_travel_lane, is_eastbound
from milepost.operators.asof import as_of_join
from milepost.road import SEGMENT_KEYS
from milepost.sources.tables import read_complete_reports, read_table


def is_real_incident() -> Column:
    """Return true unless the log entry is labelled as a false alarm."""
    return ~normalize_label("kind").eqNullSafe("false_alarm")


def is_ongoing(time: Column) -> Column:
    """Return whether the incident has started and is still open at `time`."""
    return (F.col("start_time") <= time) & (
        F.col("end_time").isNull() | (time < F.col("end_time"))
    )


def compute_speed_impact(
    reports: DataFrame,
    incidents: DataFrame,
    *,
    lead_seconds: int = 900,
    upstream: int = 2,
) -> DataFrame:
    """Compute the travel-lane report count and mean speed before and during each incident.

    The affected area is the incident's segment plus the `upstream` segments before it. An incident
    with no end time is treated as ongoing.

    A period's total is the reverse cumulative sum at its start minus that at its end. Each report
    is therefore aggregated once, under the latest period boundary before it, no matter how many
    incidents overlap there.
    """
    boundaries = _build_period_boundaries(incidents, lead_seconds, upstream)
    traffic = reports.filter(in_travel_lane()).select(*SEGMENT_KEYS, "time", "speed")
    interval_totals = (
        as_of_join(
            traffic,
            boundaries.select(*SEGMENT_KEYS, "time").distinct(),
            SEGMENT_KEYS,
            "since",
        )
        .filter(F.col("since").isNotNull())
        .groupBy(*SEGMENT_KEYS, F.col("since.time").alias("time"))
        .agg(F.count("*").alias("n_reports"), F.sum("speed").alias("speeds"))
    )
    reverse_window = Window.partitionBy(*SEGMENT_KEYS).orderBy(F.desc("time"))
    cumulative_totals = (
        boundaries.unionByName(interval_totals, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(reverse_window) for name in ("n_reports", "speeds")}
        )
        .filter(F.col("incident_id").isNotNull())
    )

    def sum_period(col_name: str, period: str) -> Column:
        return F.coalesce(F.sum(F.col(col_name) * F.col(period)), F.lit(0))

    periods = ("before", "during")
    counts = [sum_period("n_reports", p).alias(f"n_{p}") for p in periods]
    means = [
        F.try_divide(sum_period("speeds", p), sum_period("n_reports", p)).alias(
            f"speed_{p}"
        )
        for p in periods
    ]
    return cumulative_totals.groupBy("incident_id").agg(*counts, *means)


def _build_period_boundaries(
    incidents: DataFrame, lead_seconds: int, upstream: int
) -> DataFrame:
    """Build the start (1) and end (-1) boundaries of each incident's periods, per segment."""

    def make_boundary(time: Column, before: int, during: int) -> Column:
        signs = F.lit(before).alias("before"), F.lit(during).alias("during")
        return F.struct(time.alias("time"), *signs)

    start = F.col("start_time")
    end = F.col("end_time")
    boundaries = F.array(
        make_boundary(start - lead_seconds, before=1, during=0),
        make_boundary(start, before=-1, during=1),
        make_boundary(F.when(end < start, start).otherwise(end), before=0, during=-1),
    )
    return (
        _explode_incident_segments(incidents, upstream)
        .select("incident_id", *SEGMENT_KEYS, F.inline(boundaries))
        .filter(F.col("time").isNotNull())
    )


def find_first_approaches(
    reports: DataFrame, incidents: DataFrame, upstream: int = 4
) -> DataFrame:
    """Find each vehicle's first report in the affected area during each real incident.

    The affected area is the incident's segment plus the `upstream` segments before it. Exit-lane
    reports are excluded because those vehicles are leaving the road.
    """
    incident_segments = _explode_incident_segments(
        incidents.filter(is_real_incident()), upstream
    )
    return (
        reports.filter(~in_exit_lane())
        .join(incident_segments, list(SEGMENT_KEYS))
        .filter(is_ongoing(F.col("time")))
        .groupBy("vid", "incident_id")
        .agg(F.min(F.struct("time", "seq", "miles_to_go", "speed")).alias("first"))
        .select("incident_id", "vid", "first.time", "first.miles_to_go", "first.speed")
    )


def _explode_incident_segments(incidents: DataFrame, upstream: int) -> DataFrame:
    """Explode each incident into one row per affected `seg`, with `miles_to_go` to the incident."""
    upstream_sign = F.when(is_eastbound(), -1).otherwise(1).cast("long")
    exploded = incidents.withColumn(
        "miles_to_go", F.explode(F.lit(list(range(upstream + 1))))
    )
    return exploded.withColumn(
        "seg", F.col("seg") + upstream_sign * F.col("miles_to_go")
    )


def incident_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speeds at and upstream of each incident, for the 15 minutes before and during it."""
    incidents = read_table(spark, data_dir, "incidents")
    return compute_speed_impact(read_complete_reports(spark, data_dir), incidents)


def incident_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when, and how far out, each vehicle nearing an incident could first have been warned."""
    incidents = read_table(spark, data_dir, "incidents")
    return find_first_approaches(read_complete_reports(spark, data_dir), incidents)
