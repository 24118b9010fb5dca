"""Shuffles that keep task size constant as the input grows.

Adaptive query execution sizes tasks by compressed bytes and never exceeds the session's shuffle
partition count. Reports compress so well that a task can get millions of rows, so these shuffles
are sized by row count instead.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from milepost.operators.search import with_prefix_length
from milepost.session import session_settings

_ROWS_PER_TASK = 500_000
# Number of hash buckets used to count rows and detect hot keys.
_BUCKETS = 2**10
# Rows sampled per full task, enough to estimate its size to within about 2%.
_SAMPLES_PER_TASK = 2_500
# Sampled rows per task that are collected as candidate range boundaries.
_QUANTILES_PER_TASK = 50


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for `n_rows` that keeps tasks small and the cores busy."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = min(n_partitions, spark.sparkContext.defaultParallelism)
    return max(min_tasks, math.ceil(n_rows / _ROWS_PER_TASK))


def sized_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes the session's shuffle partition count for `df`.

    Unlike `repartition`, this allows partial aggregation before the shuffle, so a hot key does not
    overload one task. `df` is scanned once, eagerly, to count it. If it fits in one task, the
    settings are left unchanged to avoid small files.
    """
    spark, n_rows = df.sparkSession, df.count()
    overrides = {
        "spark.sql.shuffle.partitions": str(task_count(spark, n_rows)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, overrides if n_rows > _ROWS_PER_TASK else {})


def in_sample() -> Column:
    """Return a predicate that selects the sample `merge_in_ranges` uses to plan its tasks."""
    return F.rand(seed=0) < _SAMPLES_PER_TASK / _ROWS_PER_TASK


def merge_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    merge: Callable[..., DataFrame],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Range-partition `df` by `keys` into small partitions and apply `merge`.

    `merge` must group by `keys` and accept its own output. Adjacent keys are co-located, so a
    table partitioned along them can be written without another shuffle.

    `df` is shuffled once, unless a hot key requires pre-aggregation. It is scanned two more times:
    eagerly to count it, and by Spark to find the range boundaries.

    A materialized `sample` of `df`, selected with `in_sample`, avoids both scans and only affects
    which task gets a row. The keys must then be integers, and `merge` must also group by any
    column names passed after the DataFrame.
    """
    spark = df.sparkSession
    if sample is None:
        sizes = df.groupBy(F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))).count()
        n_rows, max_size = (
            n or 0 for n in sizes.agg(F.sum("count"), F.max("count")).first()
        )
        if max_size - n_rows / _BUCKETS > _ROWS_PER_TASK:
            df = merge(df)
        return merge(df.repartitionByRange(task_count(spark, n_rows), *keys))

    bounds = _marks(sample, keys)
    n_tasks = task_count(spark, len(bounds) * _ROWS_PER_TASK // _QUANTILES_PER_TASK)
    bound_counts = Counter(bounds)
    if max(bound_counts.values(), default=0) > _QUANTILES_PER_TASK:
        df, bounds = merge(df), list(bound_counts)
    cuts = (
        [bounds[len(bounds) * n // n_tasks] for n in range(1, n_tasks)]
        if bounds
        else []
    )
    partitioned = _with_task_no(df, keys, cuts).repartitionById(n_tasks, "task_no")
    return merge(partitioned, "task_no").drop("task_no")


def _marks(sample: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Collect approximate key quantiles by taking evenly spaced rows from the sorted sample."""
    step = min(_SAMPLES_PER_TASK, _ROWS_PER_TASK) // _QUANTILES_PER_TASK
    numbered = (
        sample.select(*keys)
        .sort(*keys)
        .withColumn("n", F.monotonically_increasing_id())
    )
    return numbered.filter(F.col("n") % step == 0).select(*keys).collect()


def _with_task_no(df: DataFrame, keys: Sequence[str], cuts: Sequence[Row]) -> DataFrame:
    """Add `task_no`, the number of sorted range boundaries (`cuts`) at or before the row's keys."""
    cuts_json = F.lit(json.dumps([cut.asDict() for cut in cuts]))
    cuts_array = F.from_json(cuts_json, ArrayType(df.select(*keys).schema))
    df = df.withColumns({"key": F.struct(*keys), "cuts": cuts_array})
    assigned = with_prefix_length(
        df, "cuts", lambda cut: cut <= F.col("key"), len(cuts), "task_no"
    )
    return assigned.drop("key", "cuts")
