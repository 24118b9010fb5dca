"""Congestion pricing: a toll per segment and minute, charged to vehicles entering the segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_div
from milepost.functions.predicates import in_exit_lane, in_travel_lane
from milepost.operators.timeline import unchanged, gap_at_most
from milepost.plans.histories import history_by_second
from milepost.road import MINUTE, SEGMENT_KEYS
from milepost.sources.scratch import ScratchTable, create_scratch_path
from milepost.sources.sinks import new_outputs, write_table
from milepost.sources.tables import read_complete_reports

_TOLL_KEYS = [*SEGMENT_KEYS, "minute"]


def run_toll_job(
    reports: DataFrame,
    output_path: str,
    *,
    speed_threshold: int = 40,
    lookback_minutes: int = 5,
    max_gap: int = 2 * MINUTE,
) -> DataFrame:
    """Write the `tolls`, `charges` and `accounts` tables to a new directory and return `accounts`.

    A report outside the exit lane counts as a segment entry, unless the vehicle's previous report
    was in the same segment at most `max_gap` seconds earlier. Accounts are aggregated from the
    written charges, and the three tables are committed together.
    """
    spark = reports.sparkSession
    is_same_visit = F.coalesce(
        unchanged(*SEGMENT_KEYS) & gap_at_most(max_gap), F.lit(False)
    )
    with new_outputs(spark, output_path) as (staging_path,):
        steps = history_by_second(reports, *SEGMENT_KEYS, "lane", "speed").steps()
        derived_columns = {
            "minute": floor_div("time", MINUTE),
            "enters": ~is_same_visit & ~in_exit_lane(),
        }
        with ScratchTable(
            steps.withColumns(derived_columns).drop("previous"), "sightings"
        ) as observations:
            traffic = observations.filter(in_travel_lane())
            entries = observations.filter("enters")
            computed_tolls = _compute_tolls(traffic, speed_threshold, lookback_minutes)
            tolls = write_table(computed_tolls, f"{staging_path}/tolls")
            tolled_entries = entries.join(tolls, _TOLL_KEYS).select(
                "vid", "time", *SEGMENT_KEYS, "toll_cents"
            )
            charges = write_table(tolled_entries, f"{staging_path}/charges")
            write_table(
                _aggregate_accounts(entries, charges), f"{staging_path}/accounts"
            )
    return spark.read.parquet(f"{output_path}/accounts")


def _compute_tolls(
    traffic: DataFrame, speed_threshold: int, lookback_minutes: int
) -> DataFrame:
    """Compute tolls for congested segments: one cent per distinct vehicle in the lookback window.

    A segment is congested if its mean speed over the window is below `speed_threshold`. This is
    determined from per-minute sums, so the distinct count runs only on congested segments.
    """
    traffic = traffic.withColumnRenamed("minute", "seen_in")
    toll_minutes = F.sequence(F.col("seen_in") + 1, F.col("seen_in") + lookback_minutes)
    congested = (
        traffic.groupBy(*SEGMENT_KEYS, "seen_in")
        .agg((F.sum("speed") - speed_threshold * F.count("*")).alias("surplus"))
        .withColumn("minute", F.explode(toll_minutes))
        .groupBy(*_TOLL_KEYS)
        .agg(
            F.sum("surplus").alias("surplus"),
            F.collect_list("seen_in").alias("sources"),
        )
        .filter(F.col("surplus") < 0)
        .select(*_TOLL_KEYS, F.explode("sources").alias("seen_in"))
    )
    by_minute = traffic.join(congested, [*SEGMENT_KEYS, "seen_in"]).groupBy(*_TOLL_KEYS)
    return by_minute.agg(F.count_distinct("vid").alias("toll_cents"))


def _aggregate_accounts(entries: DataFrame, charges: DataFrame) -> DataFrame:
    entries_and_charges = entries.select("vid").unionByName(
        charges, allowMissingColumns=True
    )
    return entries_and_charges.groupBy("vid").agg(
        F.count_if(F.isnull("toll_cents")).alias("n_entries"),
        F.count("toll_cents").alias("n_charged"),
        F.coalesce(F.sum("toll_cents"), F.lit(0)).alias("total_cents"),
    )


def congestion_toll_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's total tolls for entering recently congested segments."""
    reports = read_complete_reports(spark, data_dir)
    return run_toll_job(reports, f"{create_scratch_path(spark, 'tolls')}/out")
