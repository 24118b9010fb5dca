"""Deterministic aggregates that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.arithmetic import Operand, as_column, truncated_div

# A list of vehicle ids is formatted as `[7 - 3 - 7]`.
LIST_OPEN = "["
LIST_SEPARATOR = " - "
LIST_CLOSE = "]"


def report_count() -> Column:
    """Count the rows in the group, including duplicates."""
    return F.count("*").alias("n_reports")


def first_time() -> Column:
    """Return the time of the group's earliest report."""
    return F.min("time").alias("first_time")


def first_report_value(name: str) -> Column:
    """Return a field of the group's earliest report, breaking ties by arrival order."""
    return F.min(F.struct("time", "seq", F.col(name).alias("value")))["value"].alias(
        name
    )


def truncated_mean_speed(speed_sum: Operand, n_reports: Operand) -> Column:
    """Compute the mean speed from a sum and count, truncated toward zero: 70 and 75 give 72."""
    return truncated_div(speed_sum, n_reports).cast("int").alias("avg_speed")


def average_speed() -> Column:
    """Compute the group's mean speed, truncated toward zero."""
    return truncated_mean_speed(F.sum("speed"), F.count("*"))


def concat_sorted(item: Operand, order_by: str) -> Column:
    """Concatenate the group's non-null items into a delimited string, sorted by `order_by`."""
    item = as_column(item)
    entry = F.struct(F.col(order_by).alias("place"), item.cast("string").alias("item"))
    entries = F.sort_array(F.collect_list(F.when(item.isNotNull(), entry)))
    return F.array_join(entries["item"], LIST_SEPARATOR)


def format_sorted_list(item: Operand, order_by: str) -> Column:
    """Wrap the result of `concat_sorted` in list brackets."""
    return F.concat(F.lit(LIST_OPEN), concat_sorted(item, order_by), F.lit(LIST_CLOSE))
