"""Streaming exit-lane counts for feeds with late or duplicate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import first_time, report_count
from milepost.functions.arithmetic import floor_div, hour_no
from milepost.functions.predicates import in_exit_lane
from milepost.operators.lateness import closing_arrivals
from milepost.road import EXIT_LANE, HOUR, REPORT_FIELDS
from milepost.session import cached
from milepost.sources.scratch import ScratchTable
from milepost.streaming.clock import REPLAY_LATENESS
from milepost.streaming.job import StreamJob, StreamRun
from milepost.streaming.replay import replay_archive

ON_TIME_SCHEMA = "first_time BIGINT, xway BIGINT, lane INT, n_reports BIGINT"
DISTINCT_SCHEMA = "hour_no BIGINT, xway BIGINT, first_time BIGINT, n_reports BIGINT"

# A partial count is either a single report or the running total for one expressway and hour.
_PARTIAL_COUNT_SCHEMA = f"window_no BIGINT, seq BIGINT, {ON_TIME_SCHEMA}"
_FIRST, _LAST = -(2**63), 2**63 - 1


def run_on_time_exit_stream(
    spark: SparkSession, input_path: str, output_path: str, run: StreamRun
) -> None:
    """Count exits per expressway and hour, closing each window on the first exit of a later hour.

    Reports for a closed window are dropped, and its output is never updated. Spark's watermark
    only advances between micro-batches, so what it drops depends on batch boundaries. This job
    evaluates lateness per report using `seq`, so results are independent of batch boundaries if
    files arrive in `seq` order. `run_disorder_stream` logs the dropped reports.
    """
    job = StreamJob(spark, run, output_path)
    sink = job.output(output_path, ON_TIME_SCHEMA)
    window_state = job.state("open-hour", _PARTIAL_COUNT_SCHEMA)

    def write_counts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.unionByName(window_state.load(batch_id))
        ) as partial_counts:
            with_cutoff = partial_counts.withColumn("oldest_open", F.col("window_no"))
            with (
                ScratchTable(
                    closing_arrivals(with_cutoff, "lane"), "closings"
                ) as window_closings,
                cached(_sum_on_time(partial_counts, window_closings)) as counts,
            ):
                is_open = F.col("closed_at").isNull()
                sink.append(counts.filter(~is_open), batch_id)
                # Use the minimum `seq` so saved state sorts before every row of the next batch.
                window_state.save(
                    counts.filter(is_open).withColumn("seq", F.lit(_FIRST)), batch_id
                )

    exits = job.read_reports(input_path).filter(in_exit_lane())
    unit_counts = exits.select(
        floor_div("time", HOUR).alias("window_no"),
        "xway",
        "lane",
        "seq",
        F.col("time").alias("first_time"),
        F.lit(1).alias("n_reports"),
    )
    # End of input is a sentinel report in the last possible window, which closes all earlier ones.
    markers = job.end_markers().select(
        F.lit(_LAST).alias("window_no"),
        F.lit(_LAST).alias("seq"),
        F.lit(EXIT_LANE).alias("lane"),
    )
    job.on_batch(
        "on-time-exits",
        unit_counts.unionByName(markers, allowMissingColumns=True),
        write_counts,
    )
    job.execute()


def _sum_on_time(partial_counts: DataFrame, window_closings: DataFrame) -> DataFrame:
    return (
        partial_counts.join(window_closings, ["lane", "window_no"])
        .filter(F.col("closed_at").isNull() | (F.col("seq") <= F.col("closed_at")))
        .groupBy("window_no", "closed_at", "xway", "lane")
        .agg(
            F.min("seq").alias("seq"),
            F.min("first_time").alias("first_time"),
            F.sum("n_reports").alias("n_reports"),
        )
    )


def run_distinct_exit_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run: StreamRun,
    *,
    lateness_seconds: int = 0,
) -> None:
    """Count deduplicated exit reports per expressway and hour.

    The state store holds one row per distinct report in the open windows. Deduplication uses an
    aggregation, which unlike `dropDuplicates` combines duplicates before the shuffle.
    """
    job = StreamJob(spark, run, output_path)
    sink = job.output(output_path, DISTINCT_SCHEMA)
    exits = job.read_reports(input_path).filter(in_exit_lane())
    distinct_exits = (
        job.clock(lateness_seconds).tumbling(exits, HOUR, *REPORT_FIELDS).count()
    )

    def write_counts(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(
            batch_df.groupBy(hour_no(), "xway").agg(first_time(), report_count()),
            batch_id,
        )

    job.on_batch("distinct-exits", distinct_exits, write_counts)
    job.execute()


def stream_exit_lane_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return hourly exit-lane counts with zero allowed lateness."""
    return replay_archive(spark, data_dir, run_on_time_exit_stream, ON_TIME_SCHEMA)


def stream_exit_lane_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return hourly exit-lane counts, excluding redeliveries and resends."""
    return replay_archive(
        spark,
        data_dir,
        run_distinct_exit_stream,
        DISTINCT_SCHEMA,
        lateness_seconds=REPLAY_LATENESS,
    )
