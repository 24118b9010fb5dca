"""Binary search in a sorted array column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_prefix_length(
    df: DataFrame,
    array_col: str,
    predicate: Callable[[Column], Column],
    max_length: int,
    name: str,
) -> DataFrame:
    """Add column `name` with the number of leading `array_col` elements that satisfy `predicate`.

    The predicate must hold for a prefix of the array, which has at most `max_length` elements.
    A null array gives 0. The search is unrolled into one projection per bit, because a higher-order
    function would fall back from codegen and copy the array into every row.
    """
    length = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        candidate_length = length + (1 << bit)
        element = F.try_element_at(array_col, candidate_length)
        df = df.withColumn(
            name, F.when(predicate(element), candidate_length).otherwise(length)
        )
    # Block predicate pushdown: a filter expression would triple in size with each projection.
    return df.withColumn(name, F.explode(F.array(length)))
