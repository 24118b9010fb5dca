"""Row-level predicates for position reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.road import (
    EASTBOUND,
    EXIT_LANE,
    FIRST_TRAVEL_LANE,
    LAST_TRAVEL_LANE,
    REPORT_FIELDS,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def is_complete() -> Column:
    """Match reports with all eight fields non-null. Unlike `dropna`, allows predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in REPORT_FIELDS)


def in_exit_lane() -> Column:
    """Match reports from the exit lane."""
    return F.col("lane") == EXIT_LANE


def in_travel_lane() -> Column:
    """Match reports from a travel lane, excluding ramps."""
    return F.col("lane").between(FIRST_TRAVEL_LANE, LAST_TRAVEL_LANE)


def is_eastbound() -> Column:
    """Match reports whose direction, as sent by the vehicle's tag, is eastbound."""
    return F.col("dir") == EASTBOUND


def in_segment(segment: int) -> Column:
    """Match reports from the given segment, in any lane and direction."""
    return F.col("seg") == segment


def in_segments(first: int | Column, last: int | Column) -> Column:
    """Match reports in an inclusive range of segments. A reversed range matches nothing."""
    return F.col("seg").between(first, last)


def faster_than(limit: int | Column) -> Column:
    """Match reports whose speed is strictly above the limit."""
    return F.col("speed") > limit
