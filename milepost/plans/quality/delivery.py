"""Delivery quality metrics for the report feed: late data, gaps and latency."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.aggregates import report_count
from milepost.functions.arithmetic import (
    safe_subtract,
    floor_div,
    hour_no,
    window_start,
)
from milepost.functions.predicates import any_of, in_exit_lane, in_segment
from milepost.operators.lateness import closing_arrivals
from milepost.plans.core.averages import STANDARD_SEGMENT
from milepost.plans.core.radar import STANDARD_RADAR
from milepost.road import HOUR
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_complete_reports, read_table

ALLOWED_LATENESS_SECONDS = (0, 60, 900, 3600)
DELAY_PERCENTILES = (50, 95, 99)

# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


class StreamingJobSpec(NamedTuple):
    """The filter and window duration that determine which reports a streaming job drops as late."""

    name: str
    keeps: Column
    window_seconds: int


def get_default_job_specs() -> list[StreamingJobSpec]:
    """Return specs for the exit, radar and average jobs with their default settings."""
    return [
        StreamingJobSpec("exit", in_exit_lane(), HOUR),
        StreamingJobSpec(
            "radar", STANDARD_RADAR.catches(), STANDARD_RADAR.window_seconds
        ),
        StreamingJobSpec("average", in_segment(STANDARD_SEGMENT), HOUR),
    ]


def assign_reports_to_jobs(
    reports: DataFrame, jobs: Sequence[StreamingJobSpec]
) -> DataFrame:
    """Return one row per report and matching `job`, with that job's window `length`."""
    job_structs = [
        F.struct(
            F.lit(job.name).alias("job"),
            F.lit(job.window_seconds).alias("length"),
            job.keeps.alias("keeps"),
        )
        for job in jobs
    ]
    matched = reports.filter(any_of(job.keeps for job in jobs))
    return (
        matched.select("*", F.inline(F.array(*job_structs)))
        .filter("keeps")
        .drop("keeps")
    )


def count_late_reports(
    reports: DataFrame,
    jobs: Sequence[StreamingJobSpec],
    lateness_thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Count the reports that would be dropped as late, per job, allowed lateness and window.

    A report is late if the job has already received one whose event time is at least the allowed
    lateness past the end of its window. The count is an upper bound for a job that only advances
    its watermark between micro-batches.
    """
    scenarios = (
        assign_reports_to_jobs(reports, jobs)
        .withColumn("allowance", F.explode(F.lit(list(lateness_thresholds))))
        .withColumn("window_no", floor_div("time", "length"))
        .withColumn(
            "oldest_open", floor_div(safe_subtract("time", "allowance"), "length")
        )
    )
    window_closings = materialize(
        closing_arrivals(scenarios, "job", "allowance"), "closings"
    )
    return (
        scenarios.join(window_closings, ["job", "allowance", "window_no"])
        .groupBy("job", "allowance", window_start("length"))
        .agg(
            report_count(),
            F.count_if(F.col("seq") > F.col("closed_at")).alias("n_late"),
        )
    )


def find_feed_gaps(
    archive: DataFrame, segments: DataFrame, gap_threshold: int = 120
) -> DataFrame:
    """Find gaps in each known expressway's reports, by both `sent` and `received` time.

    Only gaps longer than `gap_threshold` seconds count, so none fits inside a time bucket of that
    size. Keeping just the first and last timestamp per bucket makes the size of the sort
    independent of traffic volume.
    """
    buckets = (
        archive.select("xway", F.col("time").alias("sent"), "received")
        .unpivot("xway", ["sent", "received"], "clock", "moment")
        .filter(F.col("moment").isNotNull())
        .groupBy("xway", "clock", floor_div("moment", gap_threshold).alias("span"))
        .agg(F.min("moment").alias("next_heard"), F.max("moment").alias("last_moment"))
        .join(segments, "xway", "left_semi")
    )
    prev_time = F.lag("last_moment").over(
        Window.partitionBy("xway", "clock").orderBy("span")
    )
    return (
        buckets.select("xway", "clock", prev_time.alias("last_heard"), "next_heard")
        .withColumn("gap_seconds", safe_subtract("next_heard", "last_heard"))
        .filter(F.col("gap_seconds") > gap_threshold)
    )


def delay_quantiles(
    reports: DataFrame, percentiles: Sequence[int] = DELAY_PERCENTILES
) -> DataFrame:
    """Compute the maximum and approximate percentiles of delivery delay per expressway and hour."""
    delay = safe_subtract("received", "time")
    probabilities = [pct / 100 for pct in percentiles]
    hourly_stats = reports.groupBy("xway", hour_no()).agg(
        report_count(),
        F.max(delay).alias("max_delay"),
        F.percentile_approx(delay, probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    percentile_cols = {
        f"p{pct}": F.col("quantiles")[i] for i, pct in enumerate(percentiles)
    }
    return hourly_stats.withColumns(percentile_cols).drop("quantiles")


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each streaming job's late reports per allowed lateness, to help choose a setting."""
    return count_late_reports(
        read_complete_reports(spark, data_dir), get_default_job_specs()
    )


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed gaps of over two minutes, so they are not mistaken for light traffic."""
    archive = read_table(spark, data_dir, "position_reports")
    return find_feed_gaps(archive, read_table(spark, data_dir, "road_segments"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail delivery delays for feed monitoring."""
    return delay_quantiles(read_complete_reports(spark, data_dir))
