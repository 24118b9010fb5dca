"""Replay the full archive as a stream of typed reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.scratch import create_scratch_path
from milepost.sources.stored import AppendTable
from milepost.sources.tables import table_path
from milepost.streaming.job import replay_in


def replay_archive(
    spark: SparkSession,
    data_dir: str,
    run_stream: Callable[..., None],
    schema: str,
    **settings: object,
) -> DataFrame:
    """Run a streaming job over the archive until the end of input and return its output."""
    output_dir = create_scratch_path(spark, "replay")
    archive_path = table_path(data_dir, "position_reports")
    run_stream(
        spark, archive_path, f"{output_dir}/rows", replay_in(output_dir), **settings
    )
    return AppendTable(spark, f"{output_dir}/rows", schema).read()
