"""Aggregations that can be joined back to their source rows even when the join key is skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Group by `key` and compute the given aggregates.

    Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly
    from a shuffle, but a plain aggregate would pass its own partitioning on to the join. Wrapping
    the grouping key in a struct forces another shuffle of the aggregated rows, which is cheap.
    """
    grouped = df.groupBy(F.struct(key).alias(key)).agg(*agg_exprs)
    return grouped.withColumn(key, F.col(key)[key])
