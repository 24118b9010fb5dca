"""Split each key's ordered rows into slices of roughly equal size to mitigate skew.

A window partitioned by key sorts all rows of a key in one task, and one pooled vehicle ID or one
large file can hold a third of the data. Partitioning by key and slice avoids that. The slice
boundaries (cuts) are rows sampled uniformly from the whole input, so a key is split in proportion
to its size, regardless of its distribution over time. Most keys are not split at all, while a hot
key is split many times.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.search import with_prefix_length
from milepost.operators.shuffles import task_count

# With this many cuts per shuffle partition, even the largest slice is smaller than a partition.
_CUTS_PER_PARTITION = 15
# Caps everything this module collects or broadcasts, regardless of data and configuration.
_MAX_CUTS = 2**17 - 1
# Duplicates of a row cannot be split across slices. Allow this multiple of the average slice size.
_TOLERATED_COPIES = 4


class Slicing:
    """Slice boundaries for one DataFrame. The `keys` and `order_by` columns must be non-null.

    Rows are hashed into a fixed number of buckets, and one random row is sampled from each. Rows
    with the same key and ordering values share a bucket, so the bucket sizes also reveal whether
    duplicates of one row skew the input (`flooded`). This takes one scan, plus a second to sample
    more boundaries if the input needs more tasks than the session has shuffle partitions.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        spark = df.sparkSession
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = min(_CUTS_PER_PARTITION * n_partitions, _MAX_CUTS)
        sample = _sample_buckets(df, [*keys, *order_by], n_buckets)
        self._n_tasks = task_count(spark, sum(sample["size"].to_pylist()))
        if self._n_tasks > n_partitions:
            n_buckets = min(_CUTS_PER_PARTITION * self._n_tasks, _MAX_CUTS)
            sample = _sample_buckets(df, [*keys, *order_by], n_buckets)
        sizes = sample["size"].to_pylist()
        self.flooded = (
            max(sizes, default=0) > _TOLERATED_COPIES * sum(sizes) / n_buckets
        )

        by_key = sample.group_by(keys).aggregate([(name, "list") for name in order_by])
        by_key = by_key.rename_columns({f"{name}_list": name for name in order_by})
        if not by_key.num_rows:
            by_key = (
                by_key.schema.empty_table()
            )  # Spark cannot load a list column with no chunks.
        self._keys = list(keys)
        self._order = list(order_by)
        self._most_cuts = max(map(len, by_key[order_by[0]]), default=0)
        self._cuts = spark.createDataFrame(by_key).select(
            *keys, F.sort_array(F.arrays_zip(*order_by)).alias("cuts")
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the zero-based, per-key `slice` index and the `closed` and `on_cut` flags.

        A slice is closed if it has an upper boundary, which all but a key's last slice do.
        `on_cut` flags the row at that boundary.
        """
        sort_key = F.struct(*self._order)
        with_cuts = df.join(F.broadcast(self._cuts), self._keys, "left")
        sliced = with_prefix_length(
            with_cuts, "cuts", lambda c: c < sort_key, self._most_cuts, "slice"
        )
        upper_bound = F.get("cuts", "slice")
        flags = {
            "closed": upper_bound.isNotNull(),
            "on_cut": upper_bound.eqNullSafe(sort_key),
        }
        return sliced.withColumns(flags).drop("cuts")

    def spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition by key and slice into enough partitions to keep task size bounded."""
        return sliced.repartition(self._n_tasks, *self._keys, "slice")


def _sample_buckets(df: DataFrame, columns: Sequence[str], n_buckets: int) -> pa.Table:
    """Return each hash bucket's `size` and the `columns` of one random row in it."""
    return (
        df.select(*columns, F.rand(seed=0).alias("lot"))
        .groupBy(F.pmod(F.xxhash64(*columns), F.lit(n_buckets)))
        .agg(
            F.count("*").alias("size"), *(F.min_by(c, "lot").alias(c) for c in columns)
        )
        .toArrow()
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    *,
    counted: Column | None = None,
) -> DataFrame:
    """Add a 64-bit row number per key, starting at 1, splitting large keys across tasks.

    If `counted` is given, rows where it is false repeat the previous number. `df` is scanned more
    than once, so it should be a table rather than an expensive computation.
    """
    count = F.count("*") if counted is None else F.count_if(counted)
    slice_keys = [*keys, "slice"]
    slicing = Slicing(df, keys, order_by)
    sliced = slicing.assign(df)
    # One row per boundary: the cumulative row count before the next slice.
    offsets = (
        sliced.filter("closed")
        .groupBy(*slice_keys)
        .agg(count.alias("size"))
        .withColumn(
            "offset", F.sum("size").over(Window.partitionBy(*keys).orderBy("slice"))
        )
        .select(*keys, (F.col("slice") + 1).alias("slice"), "offset")
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        slicing.spread(sliced)
        .withColumn(name, count.over(running_window))
        .join(F.broadcast(offsets), slice_keys, "left")
        .select(*df.columns, (F.coalesce("offset", F.lit(0)) + F.col(name)).alias(name))
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the maximum of `value_col` over the key's preceding rows, or null if there are none.

    Large keys are split across tasks. `order_by` must be unique within a key. `df` is scanned more
    than once.
    """
    slice_keys = [*keys, "slice"]
    slicing = Slicing(df, keys, order_by)
    sliced = slicing.assign(df)
    # One row per boundary: the running maximum before the next slice.
    prefix_maxima = (
        sliced.filter("closed")
        .groupBy(*slice_keys)
        .agg(F.max(value_col).alias("own"))
        .withColumn(
            "inherited", F.max("own").over(Window.partitionBy(*keys).orderBy("slice"))
        )
        .select(*keys, (F.col("slice") + 1).alias("slice"), "inherited")
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        slicing.spread(sliced)
        .withColumn(name, F.max(value_col).over(preceding_window))
        .join(F.broadcast(prefix_maxima), slice_keys, "left")
        .select(*df.columns, F.greatest("inherited", name).alias(name))
    )
