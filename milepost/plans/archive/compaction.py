"""Report deduplication: compact the archive and merge the text feed into it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import hour_no
from milepost.functions.line_format import field_value, is_valid_line
from milepost.operators.shuffles import in_sample, merge_in_ranges
from milepost.road import REPORT_FIELDS
from milepost.sources.feed_table import FeedTable
from milepost.sources.lines import (
    LINE_SCHEMA,
    LineFormat,
    get_invalid_lines,
    filter_lines,
    read_lines,
    parse_valid_reports,
)
from milepost.sources.scratch import ScratchTable, materialize, create_scratch_path
from milepost.sources.sinks import write_table
from milepost.sources.stored import AppendTable
from milepost.sources.tables import REPORT_COLUMNS, read_table, table_path

MERGED_SCHEMA = f"origin STRING, seq BIGINT, {REPORT_COLUMNS}, hour_no BIGINT"

# Hours are bucketed modulo about seven years to bound the slot list even with corrupt timestamps.
_HOUR_SLOTS = 2**16


def compact(archive: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the first delivery and the delivery count as `n_copies`.

    Rows are duplicates if all eight report fields are equal, using null-safe comparison.
    """

    def merge_duplicates(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*REPORT_FIELDS).agg(
            F.min("seq").alias("seq"),
            F.min_by("received", "seq").alias("received"),
            F.sum("n_copies").alias("n_copies"),
        )

    deliveries = archive.withColumn("n_copies", F.lit(1))
    merged = merge_in_ranges(deliveries, REPORT_FIELDS, merge_duplicates)
    return merged.select("seq", *REPORT_FIELDS, "received", "n_copies")


def run_merge(
    archive: DataFrame,
    lines_path: str,
    merged_path: str,
    quarantine_path: str,
    *,
    line_format: LineFormat = "text",
) -> DataFrame:
    """Append new reports from the feed to a copy of the archive and return the merged table.

    The first run creates the copy, partitioned by hour. Lines are compared by value with the
    table's current contents, so the merge is idempotent, even after a failure. A line can only
    match a report from the same hour, so other partitions are pruned.

    The archive and the lines are each read twice: once to plan the shuffles and once to run them.
    """
    spark = archive.sparkSession
    merged = AppendTable(spark, merged_path, MERGED_SCHEMA, partition_by=["hour_no"])

    def append_reports(reports: DataFrame, origin: str) -> None:
        # Each task covers a range of `seq` or time, so it writes to only a few hour partitions.
        merged.append(reports.select("*", hour_no(), F.lit(origin).alias("origin")))

    archive_sample = None
    if not merged.numbers():
        archive_sample = _materialize_sample(archive)
        append_reports(
            merge_in_ranges(archive, ["seq"], _deduplicate_by_seq, archive_sample),
            "archive",
        )

    lines = read_lines(spark, lines_path, line_format)
    with _profile_lines(lines) as (slots, source_sample, invalid_lines):
        in_slots = (hour_no() % _HOUR_SLOTS).isin(slots)
        # A text file may have grown since profiling. Defer lines from other hours to a later run.
        source = parse_valid_reports(filter_lines(lines, in_slots)).drop("source_file")
        target = merged.read().filter((F.col("hour_no") % _HOUR_SLOTS).isin(slots))
        if archive_sample is None:
            target_sample = _materialize_sample(target)
        else:
            target_sample = archive_sample.filter(in_slots).distinct()
        append_reports(
            _not_yet_held(source, target, source_sample.unionByName(target_sample)),
            "lines",
        )
        FeedTable(spark, quarantine_path, LINE_SCHEMA).append_unseen(
            invalid_lines, line_format
        )
    return merged.read().drop("hour_no")


def _materialize_sample(reports: DataFrame) -> DataFrame:
    return materialize(
        reports.select("seq", *REPORT_FIELDS).filter(in_sample()), "sample"
    )


def _deduplicate_by_seq(rows: DataFrame, *further_keys: str) -> DataFrame:
    """Keep one row per `seq`. Sorting a range uses half the memory of aggregating all columns."""
    seq_window = Window.partitionBy("seq", *further_keys).orderBy("seq")
    return (
        rows.withColumn("n", F.row_number().over(seq_window))
        .filter(F.col("n") == 1)
        .drop("n")
    )


@contextmanager
def _profile_lines(
    lines: DataFrame,
) -> Iterator[tuple[list[int], DataFrame, DataFrame]]:
    """Scan once and yield the valid lines' hour slots, a report sample and all invalid lines."""
    metrics = Observation()
    slot = F.when(is_valid_line(), hour_no(field_value("time")) % _HOUR_SLOTS)
    observed = lines.withColumn("slot", slot).observe(
        metrics, F.collect_set("slot").alias("slots")
    )
    with ScratchTable(
        observed.filter(F.isnull("slot") | in_sample()).drop("slot"), "sifted"
    ) as df:
        yield metrics.get["slots"], parse_valid_reports(df).drop(
            "source_file"
        ), get_invalid_lines(df)


def _not_yet_held(offered: DataFrame, held: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the first occurrence of each report in `offered` that is missing from `held`.

    A single aggregation over the union acts as an anti-join and deduplicates both inputs. A null
    `seq` marks an existing report. `sample` is drawn from both inputs.
    """

    def merge_duplicates(rows: DataFrame, *further_keys: str) -> DataFrame:
        first_seq = F.when(F.bool_and(F.isnotnull("seq")), F.min("seq"))
        return rows.groupBy(*REPORT_FIELDS, *further_keys).agg(first_seq.alias("seq"))

    df = offered.select(*REPORT_FIELDS, "seq").unionByName(
        held.select(*REPORT_FIELDS), allowMissingColumns=True
    )
    return merge_in_ranges(df, REPORT_FIELDS, merge_duplicates, sample).filter(
        F.isnotnull("seq")
    )


def dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove redeliveries and resends from the archive and write the result as a new table."""
    compacted = compact(read_table(spark, data_dir, "position_reports"))
    return write_table(compacted, f"{create_scratch_path(spark, 'compaction')}/reports")


def merge_lines_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive merged with the reports found only in the text feed."""
    output_dir = create_scratch_path(spark, "merge")
    return run_merge(
        read_table(spark, data_dir, "position_reports"),
        table_path(data_dir, "report_lines"),
        f"{output_dir}/reports",
        f"{output_dir}/quarantine",
        line_format="parquet",
    )
