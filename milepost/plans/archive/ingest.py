"""Ingest report lines into a typed table partitioned by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import hour_no
from milepost.functions.line_format import FIELD_TYPES, is_valid_line
from milepost.sources.feed_table import FeedTable
from milepost.sources.lines import (
    LINE_SCHEMA,
    LineFormat,
    get_invalid_lines,
    read_lines,
    parse_valid_reports,
)
from milepost.sources.scratch import ScratchTable, create_scratch_path
from milepost.sources.stored import VersionedTable
from milepost.sources.tables import table_path

_FIELDS = ", ".join(f"{name} {field_type}" for name, field_type in FIELD_TYPES.items())
TYPED_SCHEMA = f"seq BIGINT, source_file STRING, {_FIELDS}, hour_no BIGINT"
MANIFEST_SCHEMA = (
    "source_file STRING, n_lines BIGINT, n_invalid BIGINT, first_bad_line BIGINT, "
    "accepted BOOLEAN, n_loaded BIGINT"
)


def typed_table(spark: SparkSession, path: str) -> FeedTable:
    """Return the typed reports table at `path`."""
    return FeedTable(spark, path, TYPED_SCHEMA, partition_by=["hour_no"])


def typed_rows(lines: DataFrame) -> DataFrame:
    """Parse valid lines into rows for the typed table.

    Each input split covers only a few hours, so the rows are written without a shuffle.
    """
    return parse_valid_reports(lines).withColumn("hour_no", hour_no())


def run_ingest(
    spark: SparkSession,
    input_path: str,
    reports_path: str,
    quarantine_path: str,
    *,
    line_format: LineFormat = "text",
) -> DataFrame:
    """Append valid lines to the typed table, quarantine the rest, and return the typed table.

    Reruns are idempotent because each output skips lines it already contains, but they still
    scan the full input. Use `run_ingest_stream` for a directory that keeps growing.
    """
    lines = read_lines(spark, input_path, line_format)
    reports = typed_table(spark, reports_path)
    reports.append_unseen(typed_rows(lines), line_format)
    quarantine = FeedTable(spark, quarantine_path, LINE_SCHEMA)
    quarantine.append_unseen(get_invalid_lines(lines), line_format)
    return reports.read()


def run_strict_load(
    spark: SparkSession,
    input_path: str,
    reports_path: str,
    manifest_path: str,
    *,
    line_format: LineFormat = "text",
) -> DataFrame:
    """Load fully valid files, reject any file with an invalid line, and return the manifest.

    The manifest has one row per file ever submitted, with its first invalid line number and
    loaded row count. Reruns never load a file twice and pick up rejected files that have since
    been fixed. Loaded rows are never deleted, so if a previously loaded file now contains an
    invalid line, `ValueError` is raised before anything is written.
    """
    lines = read_lines(spark, input_path, line_format)
    reports = typed_table(spark, reports_path)
    manifest = VersionedTable(spark, manifest_path, MANIFEST_SCHEMA)
    with ScratchTable(_validate_files(lines), "file-checks") as checks:
        if (
            invalid_file := checks.filter("NOT accepted")
            .join(reports.files(), "source_file")
            .first()
        ):
            raise ValueError(
                f"{invalid_file.source_file} is loaded but has gained an invalid line"
            )
        accepted_lines = lines.join(
            checks.filter("accepted"), "source_file", "left_semi"
        )
        reports.append_unseen(typed_rows(accepted_lines), line_format)
        updates = (
            checks.join(_first_bad_lines(lines, checks), "source_file", "left")
            .join(reports.files(), "source_file", "left")
            .fillna(0, ["n_loaded"])
            .select(*manifest.schema.names)
        )
        manifest.publish(
            manifest.read().join(checks, "source_file", "left_anti").union(updates)
        )
    return manifest.read()


def _validate_files(lines: DataFrame) -> DataFrame:
    return (
        lines.select(
            "source_file", F.when(~is_valid_line(), F.col("seq")).alias("bad_seq")
        )
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("bad_seq").alias("n_invalid"),
            F.min("bad_seq").alias("first_bad_seq"),
        )
        .withColumn("accepted", F.col("n_invalid") == 0)
    )


def _first_bad_lines(lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Find each file's first invalid line number by counting lines up to it, avoiding a sort."""
    return (
        lines.join(checks, "source_file")
        .filter(F.col("seq") <= F.col("first_bad_seq"))
        .groupBy("source_file")
        .agg(F.count("*").alias("first_bad_line"))
    )


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text feed and return the typed table."""
    output_dir = create_scratch_path(spark, "ingest")
    feed_path = table_path(data_dir, "report_lines")
    table = run_ingest(
        spark,
        feed_path,
        f"{output_dir}/reports",
        f"{output_dir}/quarantine",
        line_format="parquet",
    )
    return table.drop("source_file")


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load of each feed file and return the manifest."""
    output_dir = create_scratch_path(spark, "strict-load")
    feed_path = table_path(data_dir, "report_lines")
    return run_strict_load(
        spark,
        feed_path,
        f"{output_dir}/reports",
        f"{output_dir}/manifest",
        line_format="parquet",
    )
