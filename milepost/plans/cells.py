"""Traffic cells: one mile of one carriageway during a five-minute slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.aggregates import report_count
from milepost.functions.arithmetic import floor_div
from milepost.functions.predicates import in_travel_lane
from milepost.road import MINUTE, SEGMENT_KEYS

SLOT_SECONDS = 5 * MINUTE
CELL = (*SEGMENT_KEYS, "slot")


def traffic_cells(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate travel-lane reports per cell into `n_reports`, `mean_speed` and `extra_aggs`."""
    return (
        reports.filter(in_travel_lane())
        .groupBy(*SEGMENT_KEYS, floor_div("time", SLOT_SECONDS).alias("slot"))
        .agg(report_count(), F.avg("speed").alias("mean_speed"), *extra_aggs)
    )
