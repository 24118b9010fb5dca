"""Streaming versions of the core jobs: read incoming lines, write one final CSV row per window.

They use the same plans as the batch jobs and produce the same rows, as long as no report is later
than `lateness_seconds` allows. Every line is validated, and invalid lines are quarantined.

If `quarantine_path` is None, the stream runs in strict mode. It reads each line only once, and an
invalid line fails its micro-batch before any output is written. The stream can then be restarted
from the same checkpoint with a quarantine path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from milepost.arguments import require_integer
from milepost.functions.predicates import in_exit_lane, in_segment
from milepost.plans.core.averages import (
    AVERAGE_SCHEMA,
    STANDARD_SEGMENT,
    fastest_per_expressway,
    select_published_columns,
    segment_averages,
)
from milepost.plans.core.exit_lanes import EXIT_USAGE_SCHEMA, count_exits
from milepost.plans.core.radar import (
    RADAR_SCHEMA,
    STANDARD_RADAR,
    Radar,
    hits_per_second,
    hits_per_window,
)
from milepost.session import cached
from milepost.sources.lines import (
    LINE_SCHEMA,
    LineFormat,
    validate_and_filter_lines,
    with_global_seq,
    get_invalid_lines,
    filter_lines,
    assign_line_seq,
    parse_valid_reports,
)
from milepost.sources.scratch import create_scratch_path
from milepost.sources.sinks import read_csv
from milepost.sources.tables import table_path
from milepost.streaming.clock import REPLAY_LATENESS
from milepost.streaming.job import StreamJob, StreamRun, replay_in


def run_exit_lane_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run: StreamRun,
    *,
    quarantine_path: str | None,
    lateness_seconds: int = 0,
    line_format: LineFormat = "text",
) -> None:
    """Append `first_time,xway,lane,n_reports` per expressway as each hourly window closes."""
    job = StreamJob(spark, run, output_path, quarantine_path)
    clock = job.clock(lateness_seconds)
    reports = _read_report_stream(
        job, input_path, line_format, in_exit_lane(), quarantine_path
    )
    sink = job.output(output_path, EXIT_USAGE_SCHEMA, "csv")
    job.on_batch("exit-lanes", count_exits(reports, clock.tumbling), sink.append)
    job.execute()


def run_radar_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    radar: Radar,
    run: StreamRun,
    *,
    quarantine_path: str | None,
    lateness_seconds: int = 0,
    line_format: LineFormat = "text",
) -> None:
    """Append `first_time,xway,n_reports,[vid - vid - ...]` as each radar window closes."""
    job = StreamJob(spark, run, output_path, quarantine_path)
    clock = job.clock(lateness_seconds)
    reports = _read_report_stream(
        job, input_path, line_format, radar.catches(), quarantine_path
    )
    sink = job.output(output_path, RADAR_SCHEMA, "csv")

    def write_hit_lists(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(hits_per_window(batch_df), batch_id)

    # State is keyed by second, so a new hit never rewrites the hit list of an entire window.
    job.on_batch(
        "radar", hits_per_second(reports, radar, clock.tumbling), write_hit_lists
    )
    job.execute()


def run_average_speed_stream(
    spark: SparkSession,
    input_path: str,
    averages_path: str,
    segment: int,
    run: StreamRun,
    *,
    quarantine_path: str | None,
    fastest_path: str | None = None,
    lateness_seconds: int = 0,
    line_format: LineFormat = "text",
) -> None:
    """Append `vid,xway,avg_speed` per vehicle in one segment as each hourly window closes.

    If `fastest_path` is set, also append the highest average per expressway. All averages for an
    hour are emitted in the same micro-batch, so both outputs are derived from the same rows.
    """
    require_integer("segment", segment)
    job = StreamJob(spark, run, averages_path, fastest_path, quarantine_path)
    clock = job.clock(lateness_seconds)
    reports = _read_report_stream(
        job, input_path, line_format, in_segment(segment), quarantine_path
    )
    averages_sink = job.output(averages_path, AVERAGE_SCHEMA, "csv")
    fastest_sink = (
        None
        if fastest_path is None
        else job.output(fastest_path, AVERAGE_SCHEMA, "csv")
    )

    def write_averages(batch_df: DataFrame, batch_id: int) -> None:
        if fastest_sink is None:
            averages_sink.append(select_published_columns(batch_df), batch_id)
            return
        with cached(batch_df):
            averages_sink.append(select_published_columns(batch_df), batch_id)
            fastest_sink.append(
                select_published_columns(fastest_per_expressway(batch_df)), batch_id
            )

    job.on_batch(
        "averages", segment_averages(reports, segment, clock.tumbling), write_averages
    )
    job.execute()


def _read_report_stream(
    job: StreamJob,
    path: str,
    line_format: LineFormat,
    condition: Column,
    quarantine_path: str | None,
) -> DataFrame:
    """Stream lines from a path and parse those matching `condition` into reports."""
    lines = job.read_lines(path, line_format)
    if quarantine_path is None:
        filtered = validate_and_filter_lines(lines, condition)
    else:
        _add_quarantine(job, lines, line_format, quarantine_path)
        filtered = filter_lines(lines, condition)
    return with_global_seq(
        parse_valid_reports(assign_line_seq(filtered, line_format)), line_format
    )


def _add_quarantine(
    job: StreamJob, lines: DataFrame, line_format: LineFormat, path: str
) -> None:
    """Add a separate streaming query that validates every line and quarantines invalid ones."""
    sink = job.output(path, LINE_SCHEMA)

    def write_invalid_lines(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(get_invalid_lines(assign_line_seq(batch_df, line_format)), batch_id)

    job.on_batch("quarantine", lines, write_invalid_lines)


def stream_exit_lane_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text feed and return exit-lane report counts per expressway and hour."""
    scratch_dir = create_scratch_path(spark, "exit-lane-stream")
    run_exit_lane_stream(
        spark,
        table_path(data_dir, "report_lines"),
        f"{scratch_dir}/usage",
        replay_in(scratch_dir),
        quarantine_path=f"{scratch_dir}/quarantine",
        lateness_seconds=REPLAY_LATENESS,
        line_format="parquet",
    )
    return read_csv(spark, f"{scratch_dir}/usage", EXIT_USAGE_SCHEMA)


def stream_speed_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text feed and return the standard radar's hit lists."""
    scratch_dir = create_scratch_path(spark, "radar-stream")
    run_radar_stream(
        spark,
        table_path(data_dir, "report_lines"),
        f"{scratch_dir}/hits",
        STANDARD_RADAR,
        replay_in(scratch_dir),
        quarantine_path=f"{scratch_dir}/quarantine",
        lateness_seconds=REPLAY_LATENESS,
        line_format="parquet",
    )
    return read_csv(spark, f"{scratch_dir}/hits", RADAR_SCHEMA)


def stream_segment_average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text feed and return hourly average speeds per vehicle in the standard segment."""
    scratch_dir = create_scratch_path(spark, "averages-stream")
    run_average_speed_stream(
        spark,
        table_path(data_dir, "report_lines"),
        f"{scratch_dir}/averages",
        STANDARD_SEGMENT,
        replay_in(scratch_dir),
        quarantine_path=f"{scratch_dir}/quarantine",
        lateness_seconds=REPLAY_LATENESS,
        line_format="parquet",
    )
    return read_csv(spark, f"{scratch_dir}/averages", AVERAGE_SCHEMA)


def stream_fastest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text feed and return the fastest vehicle per expressway and hour."""
    scratch_dir = create_scratch_path(spark, "fastest-stream")
    run_average_speed_stream(
        spark,
        table_path(data_dir, "report_lines"),
        f"{scratch_dir}/averages",
        STANDARD_SEGMENT,
        replay_in(scratch_dir),
        fastest_path=f"{scratch_dir}/fastest",
        quarantine_path=f"{scratch_dir}/quarantine",
        lateness_seconds=REPLAY_LATENESS,
        line_format="parquet",
    )
    return read_csv(spark, f"{scratch_dir}/fastest", AVERAGE_SCHEMA)
