"""Streaming sessionization of position reports by vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.aggregates import report_count, truncated_mean_speed
from milepost.functions.arithmetic import safe_subtract
from milepost.functions.predicates import in_exit_lane
from milepost.streaming.clock import REPLAY_LATENESS
from milepost.streaming.job import StreamJob, StreamRun
from milepost.streaming.replay import replay_archive

SESSION_SCHEMA = (
    "vid BIGINT, start_time BIGINT, end_time BIGINT, n_reports BIGINT, avg_speed INT, "
    "max_speed INT, used_exit BOOLEAN"
)


def run_session_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run: StreamRun,
    *,
    lateness_seconds: int = 0,
    max_gap: int = 120,
) -> None:
    """Append a summary of each vehicle session after `max_gap` seconds of inactivity.

    A late report that fills the gap between two open sessions merges them.
    """
    job = StreamJob(spark, run, output_path)
    windows = job.clock(lateness_seconds).sessions(
        job.read_reports(input_path), max_gap, "vid"
    )
    partial_sessions = windows.agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        report_count(),
        F.sum("speed").alias("speed_sum"),
        F.max("speed").alias("max_speed"),
        F.bool_or(in_exit_lane()).alias("used_exit"),
    )
    sessions = job.output(output_path, SESSION_SCHEMA)

    def write_sessions(batch_df: DataFrame, batch_id: int) -> None:
        sessions.append(_merge_partial_sessions(batch_df, max_gap), batch_id)

    job.on_batch("sessions", partial_sessions, write_sessions)
    job.execute()


def _merge_partial_sessions(partial_sessions: DataFrame, max_gap: int) -> DataFrame:
    """Merge partial sessions at most `max_gap` apart. Only those at extreme times need merging."""
    vehicle_window = Window.partitionBy("vid").orderBy("start_time")
    within_gap = (
        safe_subtract("start_time", F.lag("end_time").over(vehicle_window)) <= max_gap
    )
    return (
        partial_sessions.withColumn("opens", ~within_gap.eqNullSafe(True))
        .withColumn("session", F.count_if("opens").over(vehicle_window))
        .groupBy("vid", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            *(
                F.max(name).alias(name)
                for name in ("end_time", "max_speed", "used_exit")
            ),
            F.sum("n_reports").alias("n_reports"),
            truncated_mean_speed(F.sum("speed_sum"), F.sum("n_reports")),
        )
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return one row per vehicle session."""
    return replay_archive(
        spark,
        data_dir,
        run_session_stream,
        SESSION_SCHEMA,
        lateness_seconds=REPLAY_LATENESS,
    )
