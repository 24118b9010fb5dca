"""Variable speed signs, which override the posted limit of their segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import report_count
from milepost.functions.predicates import faster_than, in_travel_lane
from milepost.operators.asof import as_of_join
from milepost.plans.enforcement.offences import with_posted_speed_limit
from milepost.road import SEGMENT_KEYS
from milepost.sources.tables import read_complete_reports, read_table


def with_active_sign(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a `sign` struct with the active limit change's `time`, `change_id` and `speed_limit`.

    It is null when the sign is off. Changes in the same second are deduplicated by keeping the
    highest `change_id`.
    """
    deduplicated_changes = changes.groupBy(*SEGMENT_KEYS, "time").agg(
        F.max("change_id").alias("change_id"),
        F.max_by("speed_limit", "change_id").alias("speed_limit"),
    )
    is_active = F.col("sign.speed_limit").isNotNull()
    joined = as_of_join(reports, deduplicated_changes, SEGMENT_KEYS, "sign")
    return joined.withColumn("sign", F.when(is_active, F.col("sign")))


def filter_above_effective_limit(
    reports: DataFrame, changes: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the distinct reports that exceed the effective limit for their segment and time.

    `change_id` identifies the change that set the limit, and is null if the posted limit applies.
    """
    with_limits = with_posted_speed_limit(
        with_active_sign(reports, changes), segments
    ).select(
        "seq",
        "time",
        "vid",
        *SEGMENT_KEYS,
        "speed",
        F.coalesce("sign.speed_limit", "speed_limit").alias("speed_limit"),
        "sign.change_id",
    )
    return with_limits.filter(faster_than(F.col("speed_limit"))).distinct()


def compute_compliance_by_limit_change(
    reports: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute compliance metrics for each displayed limit that has travel-lane reports."""
    return (
        with_active_sign(reports.filter(in_travel_lane()), changes)
        .filter(F.col("sign").isNotNull())
        .groupBy(
            "sign.change_id",
            *SEGMENT_KEYS,
            F.col("sign.time").alias("shown_at"),
            "sign.speed_limit",
        )
        .agg(
            report_count(),
            F.avg("speed").alias("mean_speed"),
            F.avg(faster_than(F.col("sign.speed_limit")).cast("int")).alias(
                "speeding_share"
            ),
        )
    )


def speeding_against_limit_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports above the effective limit, with variable signs overriding posted limits."""
    return filter_above_effective_limit(
        read_complete_reports(spark, data_dir),
        read_table(spark, data_dir, "limit_changes"),
        read_table(spark, data_dir, "road_segments"),
    )


def sign_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure compliance with each variable limit change, to find the signs that need a radar."""
    changes = read_table(spark, data_dir, "limit_changes")
    return compute_compliance_by_limit_change(
        read_complete_reports(spark, data_dir), changes
    )
