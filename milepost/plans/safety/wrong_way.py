"""Detection of vehicles that keep moving against their reported direction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import safe_subtract
from milepost.operators.timeline import diff_from_previous
from milepost.plans.histories import heading, history_by_second, is_continuous_step
from milepost.sources.tables import read_complete_reports


def find_wrong_way_runs(reports: DataFrame, min_steps: int = 3) -> DataFrame:
    """Return one row per run of `min_steps` or more consecutive steps against the reported `dir`."""
    is_wrong_way = is_continuous_step() & (diff_from_previous("pos") * heading() < 0)
    runs = history_by_second(reports, "xway", "dir", "pos").runs(
        is_wrong_way, min_rows=min_steps + 1
    )
    return runs.select(
        "vid",
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        "first.xway",
        "first.dir",
        (F.col("n_rows") - 1).alias("n_steps"),
        F.abs(safe_subtract("last.pos", "first.pos")).alias("distance_ft"),
    )


def wrong_way_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of wrong-way movement, which indicate a road hazard or a tag evading the radar."""
    return find_wrong_way_runs(read_complete_reports(spark, data_dir))
