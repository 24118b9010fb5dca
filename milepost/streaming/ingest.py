"""Streaming ingestion of the text feed into the typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.plans.archive.ingest import TYPED_SCHEMA, typed_rows, typed_table
from milepost.sources.lines import (
    LINE_SCHEMA,
    LineFormat,
    get_invalid_lines,
    assign_line_seq,
)
from milepost.sources.scratch import create_scratch_path
from milepost.sources.stored import AppendTable
from milepost.sources.tables import table_path
from milepost.streaming.job import StreamJob, StreamRun, replay_in


def run_ingest_stream(
    spark: SparkSession,
    input_path: str,
    reports_path: str,
    run: StreamRun,
    *,
    quarantine_path: str,
    line_format: LineFormat = "text",
) -> None:
    """Append each input line exactly once to the hour-partitioned typed table or the quarantine."""
    job = StreamJob(spark, run, reports_path, quarantine_path)
    reports = job.output(reports_path, TYPED_SCHEMA, partition_by=["hour_no"])
    quarantine = job.output(quarantine_path, LINE_SCHEMA)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = assign_line_seq(batch_df, line_format)
        reports.append(typed_rows(lines), batch_id)
        quarantine.append(get_invalid_lines(lines), batch_id)

    job.on_batch("ingest", job.read_lines(input_path, line_format), ingest_batch)
    job.execute()


def reconcile_source_files(reports: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Summarise the loaded and quarantined rows for each source file."""
    combined = reports.unionByName(
        quarantine.select("source_file"), allowMissingColumns=True
    )
    return combined.groupBy("source_file").agg(
        F.count("time").alias("n_loaded"),
        F.count_if(F.col("time").isNull()).alias("n_rejected"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.sum("speed").alias("speed_sum"),
    )


def stream_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text feed as a stream and return a reconciliation summary for each file."""
    output_dir = create_scratch_path(spark, "ingest-stream")
    run_ingest_stream(
        spark,
        table_path(data_dir, "report_lines"),
        f"{output_dir}/reports",
        replay_in(output_dir),
        quarantine_path=f"{output_dir}/quarantine",
        line_format="parquet",
    )
    reports = typed_table(spark, f"{output_dir}/reports").read()
    return reconcile_source_files(
        reports, AppendTable(spark, f"{output_dir}/quarantine", LINE_SCHEMA).read()
    )
