"""Incrementally maintain hourly average vehicle speeds for all segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import truncated_mean_speed
from milepost.functions.arithmetic import floor_div, hour_no
from milepost.road import HOUR
from milepost.sources.scratch import ScratchTable, create_scratch_path
from milepost.sources.stored import AppendTable, PartitionedTable
from milepost.sources.tables import read_complete_reports

# `speed_sum` and `first_report` let a later load update a row without rereading earlier reports.
STORED_SCHEMA = (
    "hour_no BIGINT, seg INT, vid BIGINT, n_reports BIGINT, avg_speed INT, last_load BIGINT, "
    "speed_sum BIGINT, first_report STRUCT<time: BIGINT, seq: BIGINT, xway: BIGINT>"
)
_PENDING_SCHEMA = "seq BIGINT, time BIGINT, vid BIGINT, speed INT, xway BIGINT, seg INT, received BIGINT"


def run_average_loads(
    reports: DataFrame, averages_path: str, *, through_load: int | None = None
) -> DataFrame:
    """Upsert unprocessed loads into the averages table in ascending order and return the table.

    A load is the batch of reports received in one hour, and is complete once a later load starts.
    It is then committed as the table version with the same number, rewriting only the affected
    hour partitions, including those of late-arriving reports. Completed loads are never reread.

    The latest load stays open: its reports are staged and included in reads, and later runs may
    add to them or resubmit them. `through_load` skips later loads and commits all others.
    """
    spark = reports.sparkSession
    table = PartitionedTable(spark, averages_path, STORED_SCHEMA, "hour_no")
    staged = _read_pending_reports(table)
    reports = reports.select(*staged.columns)
    if table.last_version is not None:
        reports = reports.filter(F.col("received") >= (table.last_version + 1) * HOUR)
    reports = reports.union(staged.join(reports, "seq", "left_anti"))
    if through_load is not None:
        reports = reports.filter(F.col("received") < (through_load + 1) * HOUR)

    # Aggregate all pending loads in one pass so a backfill does not scan the input once per load.
    with ScratchTable(
        _totals_per_load(reports), "loads", partition_by="load"
    ) as totals:
        open_load = (
            totals.agg(F.max("load")).first()[0] if through_load is None else None
        )
        pending_loads = (
            totals.groupBy("load").agg(F.collect_set("hour_no")).orderBy("load")
        )
        for load, hours in pending_loads.toLocalIterator():
            if load == open_load:
                open_load_reports = reports.filter(F.col("received") >= load * HOUR)
                _staging_table(table, load).append(open_load_reports.exceptAll(staged))
            else:
                updates = totals.filter(F.col("load") == load).drop("load")
                table.publish(_merge_averages(table.read(hours), updates), load)
    return _current_averages(table)


def read_averages(spark: SparkSession, averages_path: str) -> DataFrame:
    """Read the averages table as of the last `run_average_loads` run."""
    return _current_averages(
        PartitionedTable(spark, averages_path, STORED_SCHEMA, "hour_no")
    )


def _current_averages(table: PartitionedTable) -> DataFrame:
    """Return the committed averages with the open load merged into the affected hours."""
    staged = _read_pending_reports(table)
    hours = staged.select(hour_no()).distinct()
    affected, unaffected = (
        table.read().join(hours, "hour_no", how) for how in ("semi", "anti")
    )
    return unaffected.unionByName(
        _merge_averages(affected, _totals_per_load(staged).drop("load"))
    ).select(
        "hour_no",
        "seg",
        "vid",
        "first_report.xway",
        "n_reports",
        "avg_speed",
        "last_load",
    )


def _staging_table(table: PartitionedTable, load: int) -> AppendTable:
    return AppendTable(
        table.spark, (table.folder / f"_open/load={load}").path, _PENDING_SCHEMA
    )


def _read_pending_reports(table: PartitionedTable) -> DataFrame:
    """Read the reports staged by earlier runs for a load that is still open."""
    load = max((table.folder / "_open").numbered("load"), default=0)
    is_open = table.last_version is None or load > table.last_version
    return _staging_table(table, load).read().filter(F.lit(is_open))


def _merge_averages(existing: DataFrame, updates: DataFrame) -> DataFrame:
    merged = _merge_totals(updates.union(existing.select(*updates.columns)))
    return merged.select("*", truncated_mean_speed("speed_sum", "n_reports"))


def _totals_per_load(reports: DataFrame) -> DataFrame:
    load = floor_div("received", HOUR)
    per_report_totals = reports.withColumns(
        {
            "hour_no": hour_no(),
            "load": load,
            "last_load": load,
            "n_reports": F.lit(1),
            "speed_sum": F.col("speed"),
            "first_report": F.struct("time", "seq", "xway"),
        }
    )
    return _merge_totals(per_report_totals, "load")


def _merge_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    return totals.groupBy("vid", "seg", "hour_no", *extra_keys).agg(
        F.sum("n_reports").alias("n_reports"),
        F.sum("speed_sum").alias("speed_sum"),
        F.min("first_report").alias("first_report"),
        F.max("last_load").alias("last_load"),
    )


def incremental_average_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every load in the archive and return the hourly vehicle averages."""
    reports = read_complete_reports(spark, data_dir)
    return run_average_loads(
        reports, f"{create_scratch_path(spark, 'incremental')}/averages"
    )
