"""Deduplication with map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, keys: Sequence[str], first_by: str | None) -> DataFrame:
    """Keep one row per key: the one with the lowest `first_by`, or any row if that is `None`.

    Tied rows must be identical, because each column is aggregated independently. This keeps the
    aggregate in Spark's fast hash map, whereas a minimum over structs would need a sort.
    """
    if first_by is None:
        return df.dropDuplicates(list(keys))
    agg_exprs = [
        F.min_by(name, first_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
