"""Vehicle travel times per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import hour_no
from milepost.operators.timeline import diff_from_previous, previous, unchanged
from milepost.plans.histories import heading, history_by_second, is_continuous_step
from milepost.sources.tables import read_complete_reports


def compute_crossing_times(reports: DataFrame) -> DataFrame:
    """Compute the count, mean and maximum duration of complete crossings per hour and segment.

    A crossing runs from a vehicle's first report in a segment to its first in the next. It is
    complete if the vehicle was tracked into each of them from the segment directly upstream.
    """
    stays_in_segment = is_continuous_step() & unchanged("seg")
    enters_next_segment = is_continuous_step() & (
        diff_from_previous("seg") == heading()
    )
    history = history_by_second(reports, "xway", "dir", "seg")
    segment_entries = history.marks(
        ~stays_in_segment.eqNullSafe(True), from_upstream=enters_next_segment
    )
    return (
        segment_entries.filter(F.col("from_upstream") & previous("from_upstream"))
        .groupBy(hour_no(previous("time")), "xway", "dir", previous("seg").alias("seg"))
        .agg(
            F.count("*").alias("n_crossings"),
            F.avg(diff_from_previous("time")).alias("mean_seconds"),
            F.max(diff_from_previous("time")).alias("max_seconds"),
        )
    )


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly crossing times for each segment."""
    return compute_crossing_times(read_complete_reports(spark, data_dir))
