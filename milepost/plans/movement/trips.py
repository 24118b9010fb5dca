"""Trips from entry ramp to exit lane."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import truncated_mean_speed
from milepost.functions.predicates import in_exit_lane
from milepost.operators.slices import with_row_number
from milepost.operators.timeline import diff_from_previous, previous, gap_at_most
from milepost.plans.histories import history_by_arrival
from milepost.road import ENTRY_LANE, EXIT_LANE, HOUR
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_complete_reports


def find_trips(reports: DataFrame, max_gap: int = 120) -> DataFrame:
    """Sessionize each vehicle's reports into trips, numbered from 1.

    Every report belongs to one trip. A trip ends at a gap of more than `max_gap` seconds, or after
    its last report in an exit lane. It is `complete` if it runs from an entry ramp to an exit lane.
    """
    has_exited = (previous("lane") == EXIT_LANE) & ~in_exit_lane()
    history = history_by_arrival(reports, "xway", "seg", "lane", "speed")
    runs = history.runs(gap_at_most(max_gap) & ~has_exited, sums=["speed"])
    trip_columns = {
        "start_time": F.col("first.time"),
        "end_time": F.col("last.time"),
        "from_xway": F.col("first.xway"),
        "from_seg": F.col("first.seg"),
        "to_xway": F.col("last.xway"),
        "to_seg": F.col("last.seg"),
        "n_reports": F.col("n_rows"),
        "avg_speed": truncated_mean_speed("sum_speed", "n_rows"),
        "complete": (F.col("first.lane") == ENTRY_LANE)
        & (F.col("last.lane") == EXIT_LANE),
    }
    trips = materialize(
        runs.withColumns(trip_columns).select("vid", "first.seq", *trip_columns),
        "trips",
    )
    numbered_trips = with_row_number(trips, ["vid"], ["start_time", "seq"], "trip_no")
    return numbered_trips.select("vid", "trip_no", *trip_columns)


def count_journeys(reports: DataFrame, max_seconds: int = 2 * HOUR) -> DataFrame:
    """Compute journey counts and durations per origin-destination pair, across both directions.

    A journey is an entry-ramp report followed by an exit-lane report from the same vehicle within
    `max_seconds`, with no other ramp report in between.
    """
    ramp_reports = reports.filter(F.col("lane").isin(ENTRY_LANE, EXIT_LANE))
    steps = history_by_arrival(ramp_reports, "xway", "seg", "lane").steps()
    return (
        steps.filter(
            (previous("lane") == ENTRY_LANE) & in_exit_lane() & gap_at_most(max_seconds)
        )
        .groupBy(
            previous("xway").alias("from_xway"),
            previous("seg").alias("from_seg"),
            F.col("xway").alias("to_xway"),
            F.col("seg").alias("to_seg"),
        )
        .agg(
            F.count("*").alias("n_journeys"),
            F.avg(diff_from_previous("time")).alias("mean_seconds"),
            F.max(diff_from_previous("time")).alias("max_seconds"),
        )
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle trip."""
    return find_trips(read_complete_reports(spark, data_dir))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of journey counts and travel times."""
    return count_journeys(read_complete_reports(spark, data_dir))
