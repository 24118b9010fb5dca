"""Hourly exit-lane usage per expressway."""

from __future__ import annotations

from pyspark.sql import DataFrame

from milepost.functions.aggregates import first_time, report_count
from milepost.functions.predicates import in_exit_lane
from milepost.operators.windows import WindowGrouping, tumbling
from milepost.road import HOUR

EXIT_USAGE_SCHEMA = "first_time BIGINT, xway INT, lane INT, n_reports BIGINT"


def count_exits(reports: DataFrame, by_window: WindowGrouping = tumbling) -> DataFrame:
    """Count exit-lane reports per expressway and hour, omitting hours with none.

    This counts reports, not distinct vehicles. `first_time` is the group's earliest report time.
    """
    return (
        by_window(reports.filter(in_exit_lane()), HOUR, "xway", "lane")
        .agg(first_time(), report_count())
        .select("first_time", "xway", "lane", "n_reports")
    )
