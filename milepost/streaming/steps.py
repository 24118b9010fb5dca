"""Step-by-step examples of how event-time windows close, using a replay of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.plans.core.averages import (
    STANDARD_SEGMENT,
    fastest_per_expressway,
    segment_averages,
)
from milepost.plans.core.exit_lanes import count_exits
from milepost.sources.scratch import create_scratch_path
from milepost.sources.stored import AppendTable
from milepost.sources.tables import table_path
from milepost.streaming.clock import REPLAY_LATENESS
from milepost.streaming.exits import ON_TIME_SCHEMA
from milepost.streaming.job import StreamJob, StreamRun, Until
from milepost.streaming.replay import replay_archive

FASTEST_VEHICLE_SCHEMA = "window_no BIGINT, xway BIGINT, vid BIGINT, avg_speed INT"


def _count_exits_until(
    spark: SparkSession, data_dir: str, output_dir: str, until: Until
) -> AppendTable:
    job = StreamJob(spark, StreamRun(f"{output_dir}/checkpoint", until))
    reports = job.read_reports(table_path(data_dir, "position_reports"))
    usage = job.output(f"{output_dir}/usage", ON_TIME_SCHEMA)
    job.on_batch(
        "exit-lanes", count_exits(reports, job.clock(0).tumbling), usage.append
    )
    job.execute()
    return usage


def stream_closed_exit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exit-lane counts for the hours closed by the watermark (all but the latest)."""
    return _count_exits_until(
        spark, data_dir, create_scratch_path(spark, "watermark"), "caught_up"
    ).read()


def stream_flushed_exit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exit-lane counts, with `flushed` marking those emitted only at the end of input.

    The stream runs until `caught_up`, then resumes from its checkpoint until `end_of_input`.
    """
    output_dir = create_scratch_path(spark, "flush")
    initial_batches = set(
        _count_exits_until(spark, data_dir, output_dir, "caught_up").numbers()
    )
    usage = _count_exits_until(spark, data_dir, output_dir, "end_of_input")
    closed = usage.read_parts(initial_batches).withColumn("flushed", F.lit(False))
    flushed = usage.read_parts(set(usage.numbers()) - initial_batches).withColumn(
        "flushed", F.lit(True)
    )
    return closed.union(flushed)


def run_winner_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run: StreamRun,
    *,
    lateness_seconds: int = 0,
) -> None:
    """Append each expressway's fastest vehicle in the standard segment as each hour closes.

    Finalised averages feed a second stateful aggregation over the same hour, keyed by expressway.
    """
    job = StreamJob(spark, run, output_path)
    reports = job.read_reports(input_path)
    clock = job.clock(lateness_seconds)
    averages = segment_averages(reports, STANDARD_SEGMENT, clock.tumbling)
    fastest_vehicles = job.output(output_path, FASTEST_VEHICLE_SCHEMA)
    job.on_batch(
        "fastest", fastest_per_expressway(averages, "window"), fastest_vehicles.append
    )
    job.execute()


def stream_hourly_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly fastest vehicles using chained windows, without writing the averages."""
    return replay_archive(
        spark,
        data_dir,
        run_winner_stream,
        FASTEST_VEHICLE_SCHEMA,
        lateness_seconds=REPLAY_LATENESS,
    )
