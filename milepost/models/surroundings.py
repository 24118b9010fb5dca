"""Features describing traffic upstream and downstream of a cell in the same time slot."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from milepost.functions.predicates import is_eastbound


def speed_contrast(first_mile: int, last_mile: int) -> Column:
    """Return the mean speed over a range of mile offsets minus the cell's own mean speed.

    Negative offsets are upstream. The result shrinks towards 0 when the range has few reports,
    and is 0 when it has none.
    """
    downstream_position = F.when(is_eastbound(), 1).otherwise(-1) * F.col("seg").cast(
        "long"
    )
    mile_window = (
        Window.partitionBy("xway", "dir", "slot")
        .orderBy(downstream_position)
        .rangeBetween(first_mile, last_mile)
    )
    n_reports = F.sum("n_reports").over(mile_window)
    speed_sum = F.sum(F.col("n_reports") * F.col("mean_speed")).over(mile_window)
    return F.coalesce(
        (speed_sum - n_reports * F.col("mean_speed")) / (n_reports + 2), F.lit(0.0)
    )
