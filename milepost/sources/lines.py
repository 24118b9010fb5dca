"""Read raw lines from the text feed and parse them into typed reports.

Both input formats produce the columns `seq`, `source_file` and `line`.

* `text`: a headerless file, or a directory of them read recursively. `seq` increases within a
  file, and files are assumed to have arrived in filename order.
* `parquet`: a table of lines numbered by a collector. `seq` increases across all files.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal, get_args

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from milepost.functions.line_format import (
    field_value,
    is_valid_line,
    split_fields,
    typed_fields,
)
from milepost.road import REPORT_FIELDS
from milepost.sources.tables import SCHEMAS

LineFormat = Literal["text", "parquet"]

LINE_SCHEMA = SCHEMAS["report_lines"]

# Number of low bits that `monotonically_increasing_id` uses for the row index within a task.
_ROW_BITS = 33
# File splits start at least 1 KiB apart, so the low bits of a split offset can be dropped.
_SPLIT_BITS = 10


def read_lines(
    spark: SparkSession, path: str, line_format: LineFormat = "text"
) -> DataFrame:
    """Read all lines under a path, with their sequence numbers."""
    return assign_line_seq(load_lines(spark.read, path, line_format), line_format)


def load_lines(
    reader: DataFrameReader | DataStreamReader, path: str, line_format: LineFormat
) -> DataFrame:
    """Load lines with a batch or streaming reader. Call `assign_line_seq` to finalize `seq`."""
    if line_format not in get_args(LineFormat):
        raise ValueError(f"unknown line format {line_format!r}")
    if line_format == "parquet":
        return reader.schema(LINE_SCHEMA).parquet(path)

    text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    split_offset = F.shiftright(F.col("_metadata.file_block_start"), _SPLIT_BITS)
    return text_df.select(
        F.shiftleft(split_offset, _ROW_BITS).alias("seq"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line"),
    )


def assign_line_seq(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Assign the final `seq` to loaded lines, which may be filtered but must not be shuffled.

    For text input, `seq` combines the file split offset with the row index within the task.
    This preserves line order in a single pass, even when several tasks read the same file.
    """
    if line_format == "text":
        return lines.withColumn("seq", F.col("seq") + _row_index_in_task(lines))
    return lines


def _row_index_in_task(df: DataFrame) -> Column:
    if not df.isStreaming:
        return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)

    # Streaming disallows `monotonically_increasing_id`. Only one constant column is sent to Python.
    @F.pandas_udf("long")
    def generate_row_indices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        offset = 0
        for batch in batches:
            yield pd.Series(np.arange(offset, offset + len(batch)))
            offset += len(batch)

    return generate_row_indices.asNondeterministic()(F.lit(True))


def filter_lines(lines: DataFrame, condition: Column) -> DataFrame:
    """Filter lines by a condition on report fields, extracting only the fields it references."""
    with_fields = lines.select("*", *(field_value(name) for name in REPORT_FIELDS))
    return with_fields.where(condition).select(*lines.columns)


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, unchanged."""
    return lines.where(~is_valid_line())


def parse_valid_reports(lines: DataFrame) -> DataFrame:
    """Parse the valid lines into typed reports, keeping `seq` and `source_file`."""
    return _parse_fields(lines.where(is_valid_line()))


def parse_reports_permissive(lines: DataFrame) -> DataFrame:
    """Parse every line. Only invalid rows keep the raw `line`; their parsed fields are unusable."""
    flagged_lines = lines.withColumn("invalid", F.when(~is_valid_line(), F.col("line")))
    return _parse_fields(flagged_lines).withColumnRenamed("invalid", "line")


def parse_reports_strict(
    lines: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Parse the output of `validate_and_filter_lines` into typed reports."""
    return _parse_fields(validate_and_filter_lines(lines, condition))


def validate_and_filter_lines(
    lines: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Filter lines by `condition`. Any invalid line, matching or not, fails the Spark job.

    Validation and filtering share one expression, so the optimizer cannot drop a line before
    it has been validated.
    """
    error_message = F.format_string(
        "invalid report line in %s: '%s'", "source_file", "line"
    )
    predicate = F.when(is_valid_line(), True if condition is None else condition)
    return filter_lines(lines, predicate.otherwise(F.raise_error(error_message)))


def _parse_fields(lines: DataFrame) -> DataFrame:
    split_lines = lines.withColumn("texts", split_fields())
    return split_lines.select("*", *typed_fields("texts")).drop("line", "texts")


def with_global_seq(reports: DataFrame, line_format: LineFormat) -> DataFrame:
    """Make `seq` comparable across files, for use as a tie-breaker within one second."""
    if line_format == "text":
        return reports.withColumn("seq", F.struct("source_file", "seq"))
    return reports
