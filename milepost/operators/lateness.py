"""Find the point in arrival order at which each tumbling window of a streaming job closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def closing_arrivals(reports: DataFrame, *keys: str) -> DataFrame:
    """Return the closing `seq` per key and `window_no` as `closed_at`, or null if never closed.

    Each report has a `seq`, a `window_no` and `oldest_open`, the oldest window still open at its
    event time. A window is closed by the first report whose `oldest_open` is past it, and any of
    its reports with a higher `seq` are late.

    This is equivalent to a running maximum over all reports in arrival order, but avoids sorting
    them by first aggregating to one row per window.
    """
    window_entries = F.array(
        F.struct(F.col("oldest_open").alias("window_no"), F.col("seq")),
        F.struct(F.col("window_no"), F.lit(None).cast("long").alias("seq")),
    )
    later_windows = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("window_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        reports.select(*keys, F.inline(window_entries))
        .groupBy(*keys, "window_no")
        .agg(F.min("seq").alias("reached_at"))
        .select(
            *keys,
            "window_no",
            F.min("reached_at").over(later_windows).alias("closed_at"),
        )
    )
