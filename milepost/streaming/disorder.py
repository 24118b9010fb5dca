"""Log reports that reach the streaming jobs out of order, so that none is dropped silently."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_div
from milepost.operators.slices import with_preceding_max
from milepost.plans.quality.delivery import (
    assign_reports_to_jobs,
    get_default_job_specs,
)
from milepost.sources.scratch import ScratchTable
from milepost.streaming.job import StreamJob, StreamRun
from milepost.streaming.replay import replay_archive

DISORDER_SCHEMA = (
    "job STRING, seq BIGINT, time BIGINT, vid BIGINT, xway BIGINT, newest_time BIGINT, "
    "dropped BOOLEAN"
)

_LOG = logging.getLogger(__name__)


def run_disorder_stream(
    spark: SparkSession, input_path: str, output_path: str, run: StreamRun
) -> None:
    """Append each report that is older than the latest one previously accepted by its job.

    `dropped` is true if its window had already closed, assuming zero allowed lateness. Files must
    arrive in `seq` order. A `seq` at or below the high-water mark of earlier batches is treated as
    a redelivery and skipped with a warning.
    """
    job = StreamJob(spark, run, output_path)
    sink = job.output(output_path, DISORDER_SCHEMA)
    progress_state = job.state(
        "progress", "job STRING, last_seq BIGINT, last_time BIGINT"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = progress_state.load(batch_id)
        deduped = batch_df.dropDuplicates(["job", "seq"]).join(
            F.broadcast(progress), "job", "left"
        )
        with ScratchTable(deduped, "arrivals") as reports:
            is_redelivery = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
            if n_skipped := reports.filter(is_redelivery).count():
                _LOG.warning(
                    "batch %d: skipped %d rows with an earlier seq", batch_id, n_skipped
                )
            sink.append(
                _find_out_of_order_reports(reports.filter(~is_redelivery)), batch_id
            )
            combined = progress.union(
                reports.filter(~is_redelivery).select("job", "seq", "time")
            )
            max_exprs = (F.max(name).alias(name) for name in ("last_seq", "last_time"))
            progress_state.save(combined.groupBy("job").agg(*max_exprs), batch_id)

    job_reports = assign_reports_to_jobs(
        job.read_reports(input_path), get_default_job_specs()
    )
    job.on_batch(
        "disorder",
        job_reports.select("job", "length", "seq", "time", "vid", "xway"),
        process_batch,
    )
    job.execute()


def _find_out_of_order_reports(reports: DataFrame) -> DataFrame:
    return (
        with_preceding_max(reports, ["job"], ["seq"], "time", "newest_time")
        .withColumn("newest_time", F.greatest("newest_time", "last_time"))
        .filter(F.col("time") < F.col("newest_time"))
        .withColumn(
            "dropped", floor_div("time", "length") < floor_div("newest_time", "length")
        )
    )


def stream_out_of_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return each job's out-of-order reports, flagging those it drops."""
    return replay_archive(spark, data_dir, run_disorder_stream, DISORDER_SCHEMA)
