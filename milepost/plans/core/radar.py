"""Speed radar: detect eastbound vehicles exceeding a speed limit within a segment range."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from milepost.arguments import require_integer
from milepost.functions.aggregates import (
    first_time,
    concat_sorted,
    format_sorted_list,
    report_count,
)
from milepost.functions.predicates import faster_than, in_segments, is_eastbound
from milepost.operators.windows import WindowGrouping, tumbling

RADAR_SCHEMA = "first_time BIGINT, xway INT, n_reports BIGINT, vids STRING"


@dataclass(frozen=True)
class Radar:
    """Radar settings applied to every expressway: speed limit, segment range and window size."""

    speed_limit: int
    start_segment: int
    end_segment: int
    window_seconds: int

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            require_integer(
                name, value, minimum=1 if name == "window_seconds" else None
            )

    def watches(self) -> Column:
        """Return a predicate for eastbound reports in the monitored segments, in any lane."""
        return is_eastbound() & in_segments(self.start_segment, self.end_segment)

    def catches(self) -> Column:
        """Return a predicate for hits: monitored reports strictly above the speed limit."""
        return self.watches() & faster_than(self.speed_limit)


STANDARD_RADAR = Radar(
    speed_limit=60, start_segment=10, end_segment=12, window_seconds=1800
)


def build_per_second_lists(hits_by_second: GroupedData) -> DataFrame:
    """Concatenate each second's vehicle ids in arrival order (first aggregation stage).

    Lists are never truncated, so each must end up in a single row. Pre-aggregating by second
    distributes the sort for a busy expressway across the cluster, leaving only prebuilt strings
    for the final stage to concatenate.
    """
    return hits_by_second.agg(report_count(), concat_sorted("vid", "seq").alias("vids"))


def merge_per_second_lists(per_second_lists: DataFrame, *keys: str) -> DataFrame:
    """Merge the lists into `first_time`, `n_reports` and `vids` per key (final stage)."""
    return per_second_lists.groupBy(*keys).agg(
        first_time(),
        F.sum("n_reports").alias("n_reports"),
        format_sorted_list("vids", "time").alias("vids"),
    )


def hits_per_second(
    reports: DataFrame, radar: Radar, by_window: WindowGrouping = tumbling
) -> DataFrame:
    """Aggregate hits per window, expressway and second. In streaming, this is the stateful step."""
    hits = reports.filter(radar.catches())
    return build_per_second_lists(by_window(hits, radar.window_seconds, "time", "xway"))


def hits_per_window(per_second_lists: DataFrame) -> DataFrame:
    """Roll up the output of `hits_per_second` to one row per window and expressway."""
    per_window_lists = merge_per_second_lists(per_second_lists, "window_no", "xway")
    return per_window_lists.select("first_time", "xway", "n_reports", "vids")


def list_speeders(reports: DataFrame, radar: Radar) -> DataFrame:
    """List the vehicle id of every hit in time order, per expressway and window with a hit."""
    return hits_per_window(hits_per_second(reports, radar))
