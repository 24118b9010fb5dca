"""Report invalid lines to feed operators, with their location and rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.line_format import line_fault
from milepost.operators.slices import with_row_number
from milepost.sources.lines import get_invalid_lines
from milepost.sources.scratch import ScratchTable, create_scratch_path
from milepost.sources.sinks import require_new_paths, write_table
from milepost.sources.tables import read_table


def write_rejects(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write and return a table of invalid lines with their `line_no` and rejection reason.

    Line text is scanned once. To compute per-file line numbers, the rejects are unioned with just
    the `seq` values of the affected files, and each reject sorts directly after its own `seq`.
    """
    require_new_paths(lines.sparkSession, quarantine_path)
    with (
        ScratchTable(get_invalid_lines(lines), "rejects") as rejects,
        ScratchTable(_assign_file_numbers(rejects), "faulty-files") as files,
    ):
        line_keys = lines.join(files, "source_file").select("file_no", "seq")
        combined = line_keys.unionByName(
            rejects.join(files, "source_file"), allowMissingColumns=True
        )
        numbered = with_row_number(
            combined.withColumn("is_reject", F.col("line").isNotNull()),
            ["file_no"],
            ["seq", "is_reject"],
            "line_no",
            counted=~F.col("is_reject"),
        )
        rejects_with_reason = numbered.filter("is_reject").withColumn(
            "fault", line_fault()
        )
        columns = (
            "seq",
            "source_file",
            "line_no",
            "line",
            "fault.reason",
            "fault.field_no",
        )
        return write_table(rejects_with_reason.select(*columns), quarantine_path)


def _assign_file_numbers(lines: DataFrame) -> DataFrame:
    """Assign each file a numeric id, which is much cheaper to shuffle and sort than its path."""
    files = lines.select("source_file").distinct()
    return files.withColumn("file_no", F.monotonically_increasing_id())


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the quarantine table for the text feed."""
    lines = read_table(spark, data_dir, "report_lines")
    return write_rejects(lines, f"{create_scratch_path(spark, 'rejects')}/quarantine")
