"""Individual steps of the core jobs, run against the archive.

Use these to debug a published figure by inspecting intermediate results: the reports that pass
each filter, their window assignments, and the output of each aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import (
    average_speed,
    first_time,
    first_report_value,
    report_count,
)
from milepost.functions.predicates import (
    faster_than,
    in_exit_lane,
    in_segment,
    in_segments,
    is_eastbound,
)
from milepost.operators.windows import tumbling
from milepost.plans.core.averages import (
    STANDARD_SEGMENT,
    fastest_per_expressway,
    hourly_averages,
    select_published_columns,
    segment_averages,
)
from milepost.plans.core.jobs import write_averages
from milepost.plans.core.radar import STANDARD_RADAR, list_speeders
from milepost.road import HOUR, REPORT_FIELDS
from milepost.sources.scratch import create_scratch_path
from milepost.sources.sinks import read_csv, write_csv
from milepost.sources.tables import REPORT_COLUMNS, read_complete_reports

# Epoch seconds for the first second of year 1 and the last second of year 9999.
_CALENDAR_SECONDS = (-62_135_596_800, 253_402_300_799)


def exit_lane_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit-lane reports."""
    return read_complete_reports(spark, data_dir).filter(in_exit_lane())


def eastbound_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eastbound reports."""
    return read_complete_reports(spark, data_dir).filter(is_eastbound())


def radar_stretch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports in the standard radar's segment range, in either direction."""
    in_radar_range = in_segments(
        STANDARD_RADAR.start_segment, STANDARD_RADAR.end_segment
    )
    return read_complete_reports(spark, data_dir).filter(in_radar_range)


def speeding_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports above the standard radar's speed limit, regardless of location."""
    return read_complete_reports(spark, data_dir).filter(
        faster_than(STANDARD_RADAR.speed_limit)
    )


def segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports in the standard segment."""
    return read_complete_reports(spark, data_dir).filter(in_segment(STANDARD_SEGMENT))


def report_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert report times from epoch seconds to timestamps, or null outside years 1 to 9999."""
    timestamp = F.timestamp_add(
        "SECOND", "time", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    event_time = F.when(F.col("time").between(*_CALENDAR_SECONDS), timestamp).alias(
        "event_time"
    )
    return read_complete_reports(spark, data_dir).select("seq", "time", event_time)


def hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and report counts of non-empty hourly windows."""
    return _window_sizes(read_complete_reports(spark, data_dir), HOUR)


def radar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and report counts of the standard radar's non-empty windows."""
    return _window_sizes(
        read_complete_reports(spark, data_dir), STANDARD_RADAR.window_seconds
    )


def _window_sizes(reports: DataFrame, seconds: int) -> DataFrame:
    start = F.try_multiply("window_no", F.lit(seconds))
    bounds = start.alias("window_start"), F.try_add(start, F.lit(seconds)).alias(
        "window_end"
    )
    counts = tumbling(reports, seconds, "xway").agg(report_count())
    return counts.select(*bounds, "xway", "n_reports")


def vehicles_per_expressway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the standard segment's vehicles and reports per hour and attributed expressway."""
    averages = segment_averages(
        read_complete_reports(spark, data_dir), STANDARD_SEGMENT
    )
    return averages.groupBy("window_no", "xway").agg(
        F.count("*").alias("n_vehicles"), F.sum("n_reports").alias("n_reports")
    )


def reports_per_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per expressway, lane and hour, including duplicates."""
    reports = read_complete_reports(spark, data_dir)
    return tumbling(reports, HOUR, "xway", "lane").agg(report_count())


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and expressway of each vehicle's first report in each hour."""
    reports = read_complete_reports(spark, data_dir)
    return tumbling(reports, HOUR, "vid").agg(first_time(), first_report_value("xway"))


def archive_hit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard radar's speeder lists."""
    return list_speeders(read_complete_reports(spark, data_dir), STANDARD_RADAR)


def vehicle_hourly_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's truncated hourly average speed across all segments."""
    return tumbling(read_complete_reports(spark, data_dir), HOUR, "vid").agg(
        average_speed()
    )


def segment_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest vehicle and the vehicle count per hour, expressway and segment."""
    return fastest_per_expressway(
        hourly_averages(read_complete_reports(spark, data_dir)), "seg"
    )


def archive_segment_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard segment's averages with only the published columns."""
    reports = read_complete_reports(spark, data_dir)
    return select_published_columns(segment_averages(reports, STANDARD_SEGMENT))


def reports_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports to CSV and read them back."""
    path = f"{create_scratch_path(spark, 'csv')}/reports"
    write_csv(read_complete_reports(spark, data_dir).select(*REPORT_FIELDS), path)
    return read_csv(spark, path, REPORT_COLUMNS)


def averages_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the averages once, write both CSVs, and return their union tagged by `output`."""
    output_dir = create_scratch_path(spark, "fan-out")
    averages = segment_averages(
        read_complete_reports(spark, data_dir), STANDARD_SEGMENT
    )
    write_averages(averages, f"{output_dir}/averages", f"{output_dir}/fastest")

    def read_output(name: str) -> DataFrame:
        df = read_csv(
            spark, f"{output_dir}/{name}", "vid BIGINT, xway BIGINT, avg_speed INT"
        )
        return df.select(F.lit(name).alias("output"), "*")

    return read_output("averages").union(read_output("fastest"))
