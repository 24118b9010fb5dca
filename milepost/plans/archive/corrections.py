"""Apply auditors' corrections to the archive and to the counts published from it."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.arguments import require_integer
from milepost.functions.aggregates import first_time, report_count
from milepost.functions.arithmetic import hour_no
from milepost.functions.predicates import in_exit_lane, is_complete
from milepost.operators.search import with_prefix_length
from milepost.operators.shuffles import merge_in_ranges
from milepost.road import REPORT_FIELDS
from milepost.session import cached
from milepost.sources.scratch import materialize, create_scratch_path
from milepost.sources.stored import PartitionedTable, VersionedTable
from milepost.sources.tables import SCHEMAS, read_table

# Corrected rows record the correction applied to them, and deleted rows are kept as tombstones,
# so a stale correction that arrives in a later run can be detected and ignored.
AUDITED_SCHEMA = (
    f"{SCHEMAS['position_reports']}, correction_id BIGINT, issued BIGINT, deleted BOOLEAN, "
    "range_no INT"
)
PUBLISHED_SCHEMA = "hour_no BIGINT, xway BIGINT, first_time BIGINT, n_reports BIGINT"

_CORRECTION_FIELDS = ("issued", "correction_id", "deleted", *REPORT_FIELDS)
_COUNT_KEYS = ["hour_no", "xway"]
# Maximum number of range partitions. Beyond this, each range holds more rows instead.
_MAX_RANGES = 2**16


def to_audited_reports(archive: DataFrame) -> DataFrame:
    """Deduplicate the archive by `seq` and add the audit columns with default values."""
    return _with_audit_defaults(archive.dropDuplicates(["seq"]))


def _with_audit_defaults(archive: DataFrame) -> DataFrame:
    null_long = F.lit(None).cast("long")
    return archive.withColumns(
        {"correction_id": null_long, "issued": null_long, "deleted": F.lit(False)}
    )


def with_corrections(audited: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest upsert or delete per report, ordered by `issued`, then `correction_id`.

    The same shuffle deduplicates the rows and range-partitions them by `seq`.
    """

    def merge_by_seq(df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.first(name, ignorenulls=True).alias(name) for name in ("held", "offered")
        )
        return df.groupBy("seq").agg(*agg_exprs)

    existing = audited.select(
        "seq", F.struct("received", *_CORRECTION_FIELDS).alias("held")
    )
    combined = existing.unionByName(
        _latest_corrections(corrections), allowMissingColumns=True
    )
    current_record = F.when(F.isnotnull("held"), F.col("held").dropFields("received"))
    return (
        merge_in_ranges(combined, ["seq"], merge_by_seq)
        .select(
            "seq",
            "held.received",
            F.greatest(current_record, "offered").alias("winner"),
        )
        .select("seq", "received", "winner.*")
    )


def _latest_corrections(corrections: DataFrame) -> DataFrame:
    return (
        corrections.filter(F.col("kind").isin("upsert", "delete"))
        .withColumn("deleted", F.col("kind") == "delete")
        .groupBy("seq")
        .agg(F.max(F.struct(*_CORRECTION_FIELDS)).alias("offered"))
    )


def _newly_corrected_keys(audited: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each `seq` with a newer correction than stored. Reads only three table columns."""
    joined = _latest_corrections(corrections).join(audited, "seq", "left")
    incoming_version = F.struct("offered.issued", "offered.correction_id")
    return joined.filter(incoming_version > F.struct("issued", "correction_id")).select(
        "seq"
    )


def active_reports(audited: DataFrame) -> DataFrame:
    """Return the reports that have not been deleted."""
    return audited.filter(~F.col("deleted")).drop("issued", "deleted")


def run_corrections(
    archive: DataFrame,
    corrections: DataFrame,
    audited_path: str,
    *,
    rows_per_range: int = 10_000_000,
) -> DataFrame:
    """Apply corrections to a copy of the archive and return its active reports.

    The first run creates the copy in the same pass, range-partitioned by `seq`. Later runs read
    only the partitions their corrections refer to, and rewrite only those with a newer correction.
    The result depends only on the set of corrections received, regardless of order, duplicates or
    how they were batched across runs.
    """
    require_integer("rows_per_range", rows_per_range, minimum=1)
    table = PartitionedTable(
        archive.sparkSession, audited_path, AUDITED_SCHEMA, "range_no"
    )
    cuts = _get_range_boundaries(archive, (table.folder / "_cuts").path, rows_per_range)

    def with_range_no(df: DataFrame) -> DataFrame:
        with_cuts = df.withColumn(
            "cuts", F.from_json(F.lit(json.dumps(cuts)), "ARRAY<BIGINT>")
        )
        assigned = with_prefix_length(
            with_cuts, "cuts", lambda c: c < F.col("seq"), len(cuts), "range_no"
        )
        return assigned.drop("cuts")

    def get_ranges(df: DataFrame) -> list[int]:
        return [
            number
            for (number,) in with_range_no(df).select("range_no").distinct().collect()
        ]

    def publish(audited: DataFrame, updates: DataFrame, version: int) -> None:
        table.publish(with_range_no(with_corrections(audited, updates)), version)

    if table.last_version is None:
        publish(_with_audit_defaults(archive), corrections, 0)
    elif changed := get_ranges(
        _newly_corrected_keys(table.read(get_ranges(corrections)), corrections)
    ):
        relevant_corrections = with_range_no(corrections).filter(
            F.col("range_no").isin(changed)
        )
        publish(table.read(changed), relevant_corrections, table.last_version + 1)
    return active_reports(table.read()).drop("range_no")


def _get_range_boundaries(
    archive: DataFrame, path: str, rows_per_range: int
) -> list[int]:
    """Return the inclusive upper `seq` bound of every range except the last.

    The first run computes the boundaries from quantiles and persists them for later runs.
    """
    table = VersionedTable(archive.sparkSession, path, "cut BIGINT")
    if not table.numbers():
        n_ranges = min(math.ceil(archive.count() / rows_per_range), _MAX_RANGES)
        cuts = table.read()
        if fractions := [number / n_ranges for number in range(1, n_ranges)]:
            quantiles = F.percentile_approx(
                "seq", fractions, accuracy=10 * n_ranges
            ).alias("cuts")
            cuts = archive.agg(quantiles).select(F.explode("cuts").alias("cut"))
        table.publish(cuts)
    return sorted(cut for (cut,) in table.read().collect())


def run_restatement(
    archive: DataFrame, corrections: DataFrame, published_path: str
) -> DataFrame:
    """Update the published hourly exit-lane counts and return the rows that changed.

    If nothing is published yet, the uncorrected counts are published first. A rerun finds no
    changes and does not modify the table.
    """
    published = VersionedTable(archive.sparkSession, published_path, PUBLISHED_SCHEMA)
    with cached(
        to_audited_reports(archive.filter(is_complete() & in_exit_lane()))
    ) as exits:
        if not published.numbers():
            published.publish(_hourly_exits(exits))
        old_counts = published.read()
        new_counts = _hourly_exits(active_reports(with_corrections(exits, corrections)))
        changes = materialize(_diff_counts(old_counts, new_counts), "restatement")

    if not changes.isEmpty():
        unchanged = old_counts.join(changes, _COUNT_KEYS, "left_anti")
        restated = changes.filter(F.col("new_reports") > 0)
        published.publish(
            unchanged.union(
                restated.select(*_COUNT_KEYS, "new_first_time", "new_reports")
            )
        )
    return changes


def _hourly_exits(reports: DataFrame) -> DataFrame:
    exits = reports.filter(is_complete() & in_exit_lane())
    return exits.groupBy(hour_no(), "xway").agg(first_time(), report_count())


def _diff_counts(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    joined = old_counts.alias("old").join(new_counts.alias("new"), _COUNT_KEYS, "full")
    return joined.select(
        *_COUNT_KEYS,
        F.coalesce("old.n_reports", F.lit(0)).alias("old_reports"),
        F.coalesce("new.n_reports", F.lit(0)).alias("new_reports"),
        F.col("old.first_time").alias("old_first_time"),
        F.col("new.first_time").alias("new_first_time"),
    ).filter("old_reports != new_reports OR old_first_time != new_first_time")


def apply_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected archive, with the `correction_id` of each applied upsert."""
    return run_corrections(
        read_table(spark, data_dir, "position_reports"),
        read_table(spark, data_dir, "report_corrections"),
        f"{create_scratch_path(spark, 'corrections')}/reports",
    )


def restate_exit_lane_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the hourly exit-lane counts changed by corrections."""
    return run_restatement(
        read_table(spark, data_dir, "position_reports"),
        read_table(spark, data_dir, "report_corrections"),
        f"{create_scratch_path(spark, 'restatement')}/usage",
    )
