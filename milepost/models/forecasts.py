"""Short-term forecasts, trained on the early hours and applied to the later ones.

Features only use earlier time slots, so the target slot never leaks into its forecast. Each model
predicts the change from the previous slot, which makes a persistence forecast the baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_div
from milepost.functions.predicates import in_exit_lane
from milepost.models.fitting import fit_regression
from milepost.models.surroundings import speed_contrast
from milepost.plans.cells import SLOT_SECONDS, traffic_cells
from milepost.road import HOUR, MINUTE, SEGMENT_KEYS
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_complete_reports

# The named queries train on reports before this cutoff.
TRAINING_ENDS = 4 * HOUR

USAGE_SLOT_SECONDS = 15 * MINUTE


def predict_exit_usage(
    reports: DataFrame, training_ends: int = TRAINING_ENDS
) -> DataFrame:
    """Return `predicted` and `actual` exit-lane report counts per expressway and 15-minute slot.

    There is one row for each slot after the training period whose previous slot had exits. The
    features are the previous slot's exits, the vehicles still on the road when it ended, and the
    exits expected from the expressway's historical share of the network, which is far less noisy.
    """
    in_last_minute = (
        F.pmod("time", F.lit(USAGE_SLOT_SECONDS)) >= USAGE_SLOT_SECONDS - MINUTE
    )
    counts = reports.groupBy(
        "xway", floor_div("time", USAGE_SLOT_SECONDS).alias("slot")
    ).agg(
        F.count_if(in_exit_lane()).alias("previous"),
        F.count_if(in_last_minute & ~in_exit_lane()).alias("on_road"),
    )
    xway_window = Window.partitionBy("xway").orderBy("slot")
    slot_window = Window.partitionBy("slot")
    exit_share = F.try_divide("so_far", F.sum("so_far").over(slot_window))
    slots = counts.withColumn("so_far", F.sum("previous").over(xway_window)).select(
        "xway",
        (F.col("slot") + 1).alias("next_slot"),
        "previous",
        F.coalesce(_next_slot_value("previous", xway_window), F.lit(0)).alias("actual"),
        "on_road",
        F.coalesce(exit_share * F.sum("previous").over(slot_window), F.lit(0.0)).alias(
            "usual"
        ),
    )
    slots = materialize(slots.withColumnRenamed("next_slot", "slot"), "exit-slots")

    previous = F.col("previous")
    actual = F.col("actual")
    last_slot = slots.filter(previous > 0).agg(F.max("slot") - 1).scalar()
    observed = slots.filter(F.col("slot") <= last_slot)
    is_train = F.col("slot") < training_ends // USAGE_SLOT_SECONDS
    features = [previous, F.col("on_road"), F.col("usual")]
    change = fit_regression(observed.filter(is_train), features, actual - previous)
    predicted = F.greatest(previous + change, F.lit(0.0)).alias("predicted")
    test_df = observed.filter(~is_train & (previous > 0))
    return test_df.select("xway", "slot", "previous", "actual", predicted)


def predict_segment_speed(
    reports: DataFrame, training_ends: int = TRAINING_ENDS
) -> DataFrame:
    """Return `predicted` and `actual` mean speed per segment and five-minute slot.

    There is one row for each cell after the training period that directly follows another. The
    features compare a cell's mean speed with its end-of-slot speed, its historical mean, its
    neighbours and incoming traffic. Each has interaction terms for sample size and low speed.
    """
    cells = traffic_cells(
        reports, _speed_trend(100).alias("closing"), _speed_trend(45).alias("final")
    )
    segment_window = Window.partitionBy(*SEGMENT_KEYS).orderBy("slot")
    speed = F.col("mean_speed")
    speed_deltas = {
        "closing": F.col("closing"),
        "final": F.col("final"),
        "past": F.avg(speed).over(segment_window) - speed,
        "ahead": speed_contrast(1, 2),
        "behind": speed_contrast(-2, -1),
        "arriving": speed_contrast(-7, -3),
    }
    examples = cells.select(
        *SEGMENT_KEYS,
        (F.col("slot") + 1).alias("next_slot"),
        speed.alias("previous"),
        _next_slot_value("mean_speed", segment_window).alias("actual"),
        "n_reports",
        *(delta.alias(name) for name, delta in speed_deltas.items()),
    ).filter(F.col("actual").isNotNull())
    examples = materialize(
        examples.withColumnRenamed("next_slot", "slot"), "speed-slots"
    )

    previous = F.col("previous")
    actual = F.col("actual")
    interaction_factors = [
        F.lit(1),
        1 / F.sqrt("n_reports"),
        (previous < 40).cast("int"),
    ]
    features = [
        F.col(name) * factor for name in speed_deltas for factor in interaction_factors
    ]
    is_train = F.col("slot") < training_ends // SLOT_SECONDS
    predicted = previous + fit_regression(
        examples.filter(is_train), features, actual - previous
    )
    test_df = examples.filter(~is_train)
    return test_df.select(
        *SEGMENT_KEYS, "slot", "previous", "actual", predicted.alias("predicted")
    )


def _speed_trend(seconds: int) -> Column:
    """Aggregate a cell's mean speed in its last `seconds` minus its overall mean; 0 if unknown."""
    in_slot_tail = F.pmod("time", F.lit(SLOT_SECONDS)) >= SLOT_SECONDS - seconds
    return F.coalesce(
        F.avg(F.when(in_slot_tail, F.col("speed"))) - F.avg("speed"), F.lit(0.0)
    )


def _next_slot_value(col_name: str, window: WindowSpec) -> Column:
    is_consecutive = F.lead("slot").over(window) == F.col("slot") + 1
    return F.when(is_consecutive, F.lead(col_name).over(window))


def forecast_exit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each expressway's exits 15 minutes ahead, from the fifth hour on."""
    return predict_exit_usage(read_complete_reports(spark, data_dir))


def forecast_segment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's mean speed five minutes ahead, from the fifth hour on."""
    return predict_segment_speed(read_complete_reports(spark, data_dir))
