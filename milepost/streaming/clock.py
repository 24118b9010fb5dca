"""Event time, watermarks and windows for a stream of reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from milepost.arguments import require_integer
from milepost.functions.arithmetic import safe_subtract, floor_div

# A report's time can be any 64-bit number of seconds. Spark timestamps have a smaller range, and
# the watermark starts at zero, which would drop negative times as late. Times are therefore
# clamped to about 63,000 years either side of 0 and shifted to be non-negative. The resulting
# event time only determines when a window closes, never which reports belong to it.
_MAX_EVENT_TIME_OFFSET = 2 * 10**12
# Far enough past the event-time range to close every window, whatever the allowed lateness.
_END_OF_INPUT_TIME = 9 * 10**12

# The full event-time range. At this lateness or more, no report closes a window, so none is late.
REPLAY_LATENESS = 2 * _MAX_EVENT_TIME_OFFSET


class EventClock:
    """Groups a stream into windows that close as the watermark advances or when the input ends.

    Filter before grouping: only the reports that a job keeps advance its watermark. Once a report
    is `lateness_seconds` or more past a window's end, the next micro-batch emits the window.
    Late reports in that batch are still included; those in later batches are dropped. Windows past
    the event-time range stay open until the input ends, so an in-order feed never loses a report.

    Spark leaves the last windows open when a source is exhausted. To flush them, each row of
    `end_markers` is added as a far-future sentinel event, whose own window is never emitted.
    """

    def __init__(self, end_markers: DataFrame, lateness_seconds: int) -> None:
        require_integer("lateness_seconds", lateness_seconds, minimum=0)
        self._end_markers = end_markers
        self._lateness_seconds = min(lateness_seconds, REPLAY_LATENESS)

    def tumbling(
        self, reports: DataFrame, window_seconds: int, *keys: str
    ) -> GroupedData:
        """Group by key and `window_no`, as the batch `tumbling` does."""
        return self._watermarked(reports, window_seconds).groupBy(
            *keys,
            floor_div("time", window_seconds).alias("window_no"),
            F.window("event_time", f"{window_seconds} seconds"),
        )

    def sliding(
        self, reports: DataFrame, window_seconds: int, slide: int, *keys: str
    ) -> GroupedData:
        """Group by key and `window_start`, for windows that start at each multiple of `slide`.

        Aggregates can use `elapsed`, a report's offset in seconds from the window start.
        `window_start` is null if it overflows a 64-bit integer.
        """
        watermarked = self._watermarked(reports, 1)
        slide_offset = F.explode(F.lit(list(range(-(-window_seconds // slide)))))
        elapsed = F.pmod("time", F.lit(slide)) + F.col("back") * slide
        end = (
            _clamp("time", -2 * _MAX_EVENT_TIME_OFFSET, 2 * _MAX_EVENT_TIME_OFFSET)
            - F.col("elapsed")
            + window_seconds
        )
        # Like the result of `F.window`, this key inherits the watermark metadata of `event_time`.
        close_time = F.timestamp_seconds(
            _clamp(end + _MAX_EVENT_TIME_OFFSET, 1, 2 * _MAX_EVENT_TIME_OFFSET + 1)
        ).alias("closing", metadata=watermarked.schema["event_time"].metadata)
        return (
            watermarked.select(*reports.columns, slide_offset.alias("back"))
            .withColumn("elapsed", elapsed)
            # End markers have a null `time` and must advance the watermark before being dropped.
            .filter(F.coalesce("elapsed", F.lit(window_seconds)) < window_seconds)
            .select("*", close_time)
            .groupBy(
                *keys,
                (floor_div("time", slide) - F.col("back")).alias("window_no"),
                safe_subtract("time", "elapsed").alias("window_start"),
                "closing",
            )
        )

    def sessions(self, reports: DataFrame, max_gap: int, *keys: str) -> GroupedData:
        """Group by key and session window. A gap of exactly `max_gap` seconds continues a session.

        Spark cannot detect gaps outside the event-time range. Sessions there are split into
        buckets too short to contain a gap. These close together and the caller must merge them.
        """
        is_out_of_range = ~F.col("time").between(
            -_MAX_EVENT_TIME_OFFSET, _MAX_EVENT_TIME_OFFSET
        )
        bucket = (
            F.when(is_out_of_range, floor_div("time", max_gap + 1))
            .otherwise(0)
            .alias("part")
        )
        session = F.session_window("event_time", f"{max_gap}.5 seconds")
        return self._watermarked(reports, 1).groupBy(*keys, bucket, session)

    def _watermarked(self, reports: DataFrame, step: int) -> DataFrame:
        offset = (
            _MAX_EVENT_TIME_OFFSET // step * step
        )  # A multiple of `step` keeps windows aligned to time 0.
        shifted = _make_nullable(reports).withColumn(
            "dial", _clamp("time", -offset, offset) + offset
        )
        markers = self._end_markers.select(F.lit(_END_OF_INPUT_TIME).alias("dial"))
        return (
            shifted.unionByName(markers, allowMissingColumns=True)
            .withColumn("event_time", F.timestamp_seconds("dial"))
            .withWatermark("event_time", f"{self._lateness_seconds} seconds")
        )


def _clamp(value: Column | str, lower_bound: int, upper_bound: int) -> Column:
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def _make_nullable(reports: DataFrame) -> DataFrame:
    """Make all columns nullable so the union with end markers does not change the state schema."""
    non_nullable = [field.name for field in reports.schema if not field.nullable]
    return reports.withColumns(
        {c: F.when(F.col("time").isNotNull(), F.col(c)) for c in non_nullable}
    )
