"""End-to-end core jobs that read report lines and write CSV.

Every job validates all eight fields of every line. In strict mode (the default), it fails on the
first invalid line. Passing `quarantine_path` enables lenient mode, which writes invalid lines
there instead. Jobs never overwrite existing output, and a job's outputs are committed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.arguments import require_integer
from milepost.functions.line_format import is_valid_line
from milepost.functions.predicates import in_exit_lane, in_segment
from milepost.plans.core.averages import (
    AVERAGE_SCHEMA,
    STANDARD_SEGMENT,
    fastest_per_expressway,
    select_published_columns,
    segment_averages,
)
from milepost.plans.core.exit_lanes import EXIT_USAGE_SCHEMA, count_exits
from milepost.plans.core.radar import RADAR_SCHEMA, STANDARD_RADAR, Radar, list_speeders
from milepost.session import cached
from milepost.sources.lines import (
    LineFormat,
    with_global_seq,
    filter_lines,
    read_lines,
    parse_reports_permissive,
    parse_reports_strict,
)
from milepost.sources.scratch import create_scratch_path
from milepost.sources.sinks import new_outputs, read_csv, write_csv, write_table
from milepost.sources.tables import table_path


def run_exit_lane_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    line_format: LineFormat = "text",
) -> None:
    """Write `first_time,xway,lane,n_reports` per expressway and hour."""
    with (
        new_outputs(spark, output_path, quarantine_path) as (output, quarantine),
        _scan_reports(
            spark, input_path, line_format, in_exit_lane(), quarantine
        ) as reports,
    ):
        write_csv(count_exits(reports), output)


def run_radar_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    radar: Radar,
    *,
    quarantine_path: str | None = None,
    line_format: LineFormat = "text",
) -> None:
    """Write `first_time,xway,n_reports,[vid - vid - ...]` per expressway and radar window."""
    with (
        new_outputs(spark, output_path, quarantine_path) as (output, quarantine),
        _scan_reports(
            spark, input_path, line_format, radar.catches(), quarantine
        ) as reports,
    ):
        write_csv(list_speeders(reports, radar), output)


def run_average_speed_job(
    spark: SparkSession,
    input_path: str,
    averages_path: str,
    segment: int,
    *,
    fastest_path: str | None = None,
    quarantine_path: str | None = None,
    line_format: LineFormat = "text",
) -> None:
    """Write `vid,xway,avg_speed` per vehicle and hour in one segment.

    If `fastest_path` is set, also write the fastest vehicle per expressway and hour. The averages
    are computed once for both outputs.
    """
    require_integer("segment", segment)
    with (
        new_outputs(spark, averages_path, fastest_path, quarantine_path) as (
            *outputs,
            quarantine,
        ),
        _scan_reports(
            spark, input_path, line_format, in_segment(segment), quarantine
        ) as reports,
    ):
        write_averages(segment_averages(reports, segment), *outputs)


def write_averages(
    averages: DataFrame, averages_path: str, fastest_path: str | None
) -> None:
    """Write the hourly averages and, if `fastest_path` is set, the fastest vehicles."""
    if fastest_path is None:
        write_csv(select_published_columns(averages), averages_path)
        return
    with cached(averages):
        write_csv(select_published_columns(averages), averages_path)
        write_csv(
            select_published_columns(fastest_per_expressway(averages)), fastest_path
        )


@contextmanager
def _scan_reports(
    spark: SparkSession,
    input_path: str,
    line_format: LineFormat,
    wanted: Column,
    quarantine_path: str | None,
) -> Iterator[DataFrame]:
    """Yield the reports matching `wanted`, scanning the input once in strict or lenient mode."""
    lines = read_lines(spark, input_path, line_format)
    if quarantine_path is None:
        yield with_global_seq(parse_reports_strict(lines, wanted), line_format)
        return
    with cached(
        parse_reports_permissive(filter_lines(lines, wanted | ~is_valid_line()))
    ) as parsed:
        invalid = parsed.filter(F.isnotnull("line")).select(*lines.columns)
        write_table(invalid.hint("rebalance"), quarantine_path)
        yield with_global_seq(parsed.filter(F.isnull("line")).drop("line"), line_format)


def exit_lane_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exit-lane job in lenient mode and return report counts per expressway and hour."""
    output_dir = create_scratch_path(spark, "exit-lanes")
    run_exit_lane_job(
        spark,
        table_path(data_dir, "report_lines"),
        f"{output_dir}/usage",
        quarantine_path=f"{output_dir}/quarantine",
        line_format="parquet",
    )
    return read_csv(spark, f"{output_dir}/usage", EXIT_USAGE_SCHEMA)


def speed_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the radar job in lenient mode and return the standard radar's speeder lists."""
    output_dir = create_scratch_path(spark, "radar")
    run_radar_job(
        spark,
        table_path(data_dir, "report_lines"),
        f"{output_dir}/hits",
        STANDARD_RADAR,
        quarantine_path=f"{output_dir}/quarantine",
        line_format="parquet",
    )
    return read_csv(spark, f"{output_dir}/hits", RADAR_SCHEMA)


def segment_average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the averages job in lenient mode and return the standard segment's hourly averages."""
    output_dir = create_scratch_path(spark, "averages")
    run_average_speed_job(
        spark,
        table_path(data_dir, "report_lines"),
        f"{output_dir}/averages",
        STANDARD_SEGMENT,
        quarantine_path=f"{output_dir}/quarantine",
        line_format="parquet",
    )
    return read_csv(spark, f"{output_dir}/averages", AVERAGE_SCHEMA)


def fastest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the averages job and return the fastest vehicle per expressway and hour."""
    output_dir = create_scratch_path(spark, "fastest")
    run_average_speed_job(
        spark,
        table_path(data_dir, "report_lines"),
        f"{output_dir}/averages",
        STANDARD_SEGMENT,
        fastest_path=f"{output_dir}/fastest",
        quarantine_path=f"{output_dir}/quarantine",
        line_format="parquet",
    )
    return read_csv(spark, f"{output_dir}/fastest", AVERAGE_SCHEMA)
