"""Export the archive as text files in the jobs' input format, for replay or delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.functions.arithmetic import hour_no
from milepost.functions.line_format import report_as_line
from milepost.plans.core.exit_lanes import EXIT_USAGE_SCHEMA, count_exits
from milepost.plans.core.jobs import run_exit_lane_job
from milepost.sources.scratch import create_scratch_path
from milepost.sources.sinks import read_csv, save_to_new_path
from milepost.sources.tables import read_complete_reports


def export_lines(reports: DataFrame, output_path: str) -> None:
    """Write complete reports as headerless text, partitioned by hour, without overwriting.

    Each file is sorted by time, then arrival order. Sorting within partitions avoids a shuffle
    and lets multiple tasks write a high-volume hour in parallel.
    """
    lines = (
        reports.select(hour_no(), "time", "seq", report_as_line())
        .sortWithinPartitions("hour_no", "time", "seq")
        .select("hour_no", "line")
    )
    save_to_new_path(
        reports.sparkSession,
        lines.write.format("text").partitionBy("hour_no"),
        output_path,
    )


def export_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive and read it back as `hour_no` and `line` columns."""
    path = f"{create_scratch_path(spark, 'export')}/lines"
    export_lines(read_complete_reports(spark, data_dir), path)
    exported = spark.read.text(path).withColumnRenamed("value", "line")
    return exported.to(StructType.fromDDL("hour_no BIGINT, line STRING"))


def replay_exit_lane_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive's hourly exit counts with the exit-lane job's output on its export.

    This is the acceptance check for a data delivery. `n_replayed` is lower than `n_archived`
    where ids exceed the line format's 32-bit limit.
    """
    output_dir = create_scratch_path(spark, "replay")
    reports = read_complete_reports(spark, data_dir)
    export_lines(reports, f"{output_dir}/lines")
    run_exit_lane_job(
        spark,
        f"{output_dir}/lines",
        f"{output_dir}/usage",
        quarantine_path=f"{output_dir}/quarantine",
    )

    def select_hourly_counts(usage: DataFrame, count_alias: str) -> DataFrame:
        return usage.select(
            hour_no("first_time"), "xway", F.col("n_reports").alias(count_alias)
        )

    archived = select_hourly_counts(count_exits(reports), "n_archived")
    replayed = select_hourly_counts(
        read_csv(spark, f"{output_dir}/usage", EXIT_USAGE_SCHEMA), "n_replayed"
    )
    return archived.join(replayed, ["hour_no", "xway"], "left").fillna(
        0, ["n_replayed"]
    )
