"""Throttle events to enforce a minimum time interval per key."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_div


def throttle_events(events: DataFrame, key: str, seconds: int) -> DataFrame:
    """Keep each key's first event, then each one at least `seconds` after the last one kept.

    `events` must have one row per key and `time`, and is read twice.

    Each selection depends on the previous one, which a window function cannot express. However,
    at most one event is kept per period of `seconds`. Timestamps are therefore sorted per period
    in parallel, leaving only one binary search per period for the task that processes a key.
    """

    def throttle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, min_time = None, 0
        for batch in batches:
            times = batch["times"].values.to_numpy()
            period_indices = []
            time_indices = []
            bounds = pairwise(batch["times"].offsets.to_pylist())
            for period, (row_key, (start, end)) in enumerate(
                zip(batch[key].to_pylist(), bounds)
            ):
                idx = (
                    bisect_left(times, min_time, start, end)
                    if row_key == current_key
                    else start
                )
                if idx < end:
                    current_key = row_key
                    min_time = int(times[idx]) + seconds
                    period_indices.append(period)
                    time_indices.append(idx)
            key_values = batch[key].take(pa.array(period_indices, pa.int64()))
            yield pa.record_batch(
                [key_values, times[time_indices]], names=[key, "time"]
            )

    selected = (
        events.groupBy(key, floor_div("time", max(seconds, 1)).alias("period"))
        .agg(F.sort_array(F.collect_list("time")).alias("times"))
        .repartition(key)
        .sortWithinPartitions(key, "period")
        .mapInArrow(throttle_partition, events.select(key, "time").schema)
    )
    return events.join(selected, [key, "time"], "left_semi").select(*events.columns)
