"""Detect incidents from reports alone, using the control room's log as training labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import as_decimal
from milepost.functions.predicates import all_of
from milepost.models.fitting import fit_classifier
from milepost.models.forecasts import TRAINING_ENDS
from milepost.models.surroundings import speed_contrast
from milepost.plans.cells import CELL, SLOT_SECONDS, traffic_cells
from milepost.plans.safety.incidents import is_ongoing, is_real_incident
from milepost.road import SEGMENT_KEYS
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_complete_reports, read_table


def label_cells(cells: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add `has_incident`: whether a real incident was ongoing in the segment at mid-slot."""
    slot_midpoint = (
        as_decimal(F.col("cell.slot").outer()) * SLOT_SECONDS + SLOT_SECONDS // 2
    )
    ongoing = incidents.alias("log").filter(
        all_of(
            F.col(f"log.{key}") == F.col(f"cell.{key}").outer() for key in SEGMENT_KEYS
        )
        & is_ongoing(slot_midpoint)
        & is_real_incident()
    )
    return cells.alias("cell").withColumn("has_incident", ongoing.exists())


def score_incidents(
    reports: DataFrame, incidents: DataFrame, training_ends: int = TRAINING_ENDS
) -> DataFrame:
    """Return the incident probability, `score`, for each cell after the training period.

    An incident appears as a slow cell with a queue upstream and free flow downstream, which
    distinguishes it from the queue itself and from rush hour. Features only use the cell's slot.
    """
    cells = traffic_cells(
        reports, F.min("speed").alias("slowest"), F.max("speed").alias("fastest")
    )
    contrasts = {
        "next_mile": speed_contrast(1, 1),
        "ahead": speed_contrast(2, 4),
        "behind": speed_contrast(-2, -1),
    }
    labelled = materialize(
        label_cells(cells.withColumns(contrasts), incidents), "incident-cells"
    )

    features = [
        *map(F.col, ("mean_speed", "slowest", "fastest", *contrasts)),
        F.log("n_reports"),
    ]
    is_train = F.col("slot") < training_ends // SLOT_SECONDS
    score = fit_classifier(labelled.filter(is_train), features, F.col("has_incident"))
    return labelled.filter(~is_train).select(
        *CELL, "has_incident", score.alias("score")
    )


def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traffic cell's incident score and ground-truth label, from the fifth hour on."""
    incidents = read_table(spark, data_dir, "incidents")
    return score_incidents(read_complete_reports(spark, data_dir), incidents)
