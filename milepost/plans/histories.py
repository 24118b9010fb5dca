"""Per-vehicle report timelines and column expressions describing vehicle movement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.timeline import (
    Timeline,
    diff_from_previous,
    unchanged,
    gap_at_most,
)
from milepost.road import EASTBOUND, MAX_FEET_PER_SECOND, REPORT_INTERVAL, WESTBOUND


def history_by_second(reports: DataFrame, *columns: str) -> Timeline:
    """Order each vehicle's reports by time, keeping only the first to arrive for each second."""
    df = reports.select("vid", "time", "seq", *columns)
    return Timeline(df, ["vid"], ["time"], first_by="seq")


def history_by_arrival(
    reports: DataFrame, *columns: str, keys: Sequence[str] = ("vid",)
) -> Timeline:
    """Order each vehicle's reports by time, then arrival, deduplicating only redelivered rows."""
    return Timeline(
        reports.select(*keys, "time", "seq", *columns), keys, ["time", "seq"]
    )


def is_continuous_step() -> Column:
    """Check that a step stays on one carriageway, with at most one missing report in between."""
    return unchanged("xway", "dir") & gap_at_most(2 * REPORT_INTERVAL)


def is_plausible_step(slack_feet: int = 0) -> Column:
    """Check that a step's distance, minus `slack_feet`, can be covered in the elapsed time."""
    max_distance = F.try_multiply(
        diff_from_previous("time"), F.lit(MAX_FEET_PER_SECOND)
    )
    return F.abs(diff_from_previous("pos")) - slack_feet <= max_distance


def heading() -> Column:
    """Return 1 if positions should increase, -1 if they should decrease, null for unknown `dir`."""
    return F.when(F.col("dir") == EASTBOUND, 1).when(F.col("dir") == WESTBOUND, -1)
