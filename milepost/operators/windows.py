"""Tumbling event-time windows over bounded input."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, GroupedData

from milepost.functions.arithmetic import floor_div


class WindowGrouping(Protocol):
    """Groups reports by `window_no` and any additional keys.

    A plan that accepts a `WindowGrouping` runs unchanged in batch mode, with `tumbling`, and in
    streaming mode, with `EventClock.tumbling`.
    """

    def __call__(self, reports: DataFrame, seconds: int, *keys: str) -> GroupedData: ...


def tumbling(reports: DataFrame, seconds: int, *keys: str) -> GroupedData:
    """Group by key and half-open window. Window `n` starts at time `n * seconds`."""
    return reports.groupBy(*keys, floor_div("time", seconds).alias("window_no"))
