"""Detection of unreliable tags: shared ids and biased speed sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import report_count
from milepost.functions.arithmetic import as_decimal
from milepost.functions.predicates import in_travel_lane
from milepost.operators.timeline import diff_from_previous
from milepost.plans.histories import (
    history_by_arrival,
    history_by_second,
    is_plausible_step,
    is_continuous_step,
)
from milepost.road import FEET_PER_MILE, HOUR
from milepost.sources.tables import read_complete_reports


def find_shared_ids(reports: DataFrame, min_jumps: int = 3) -> DataFrame:
    """Find vehicle ids with at least `min_jumps` jumps, more than one corrupt position explains.

    A jump is a step that exceeds the maximum plausible distance by more than a mile.
    """
    distance_ft = F.abs(diff_from_previous("pos"))
    is_jump = ~is_plausible_step(slack_feet=FEET_PER_MILE)
    return (
        history_by_arrival(reports, "pos")
        .steps()
        .groupBy("vid")
        .agg(
            report_count(),
            F.count_if(is_jump).alias("n_jumps"),
            F.min(F.when(is_jump, F.col("time"))).alias("first_jump_time"),
            F.max(F.when(is_jump, distance_ft)).alias("max_jump_ft"),
        )
        .filter(F.col("n_jumps") >= min_jumps)
    )


def sensor_bias(
    reports: DataFrame, *, min_steps: int = 10, tolerance_percent: int = 10
) -> DataFrame:
    """Compute each vehicle's `ratio` of distance implied by reported speeds to measured distance.

    Only plausible steps ending in a travel lane count. The `verdict` is `low`, `high` or, within
    the tolerance, `ok`. It uses exact integer arithmetic, so a ratio exactly on a bound is `ok`.
    """
    distance_ft = F.abs(diff_from_previous("pos"))
    elapsed_seconds = diff_from_previous("time")
    steps = history_by_second(reports, "xway", "dir", "lane", "pos", "speed").steps()
    vehicle_totals = (
        steps.filter(is_continuous_step() & in_travel_lane() & is_plausible_step())
        .groupBy("vid")
        .agg(
            F.count("*").alias("n_steps"),
            F.sum(distance_ft).alias("measured_ft"),
            F.sum(F.col("speed") * elapsed_seconds).alias("speed_seconds"),
        )
        .filter((F.col("n_steps") >= min_steps) & (F.col("measured_ft") > 0))
    )
    reported = as_decimal("speed_seconds") * FEET_PER_MILE
    measured = as_decimal("measured_ft") * HOUR
    verdict = (
        F.when(reported * 100 < measured * (100 - tolerance_percent), "low")
        .when(reported * 100 > measured * (100 + tolerance_percent), "high")
        .otherwise("ok")
    )
    ratio = reported.cast("double") / measured.cast("double")
    return vehicle_totals.withColumns({"ratio": ratio, "verdict": verdict}).drop(
        "speed_seconds"
    )


def cloned_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids used by multiple tags, whose averages therefore mix different vehicles."""
    return find_shared_ids(read_complete_reports(spark, data_dir))


def speed_sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tag's reported speeds against the distance it actually covered."""
    return sensor_bias(read_complete_reports(spark, data_dir))
