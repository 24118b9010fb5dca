"""As-of join: match each row to the history entry in effect at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import truncated_div
from milepost.functions.predicates import all_of
from milepost.operators.search import with_prefix_length

_PAGE_ENTRIES = 1023


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    join_keys: Sequence[str],
    output_col: str,
    *,
    page_entries: int = _PAGE_ENTRIES,
) -> DataFrame:
    """Add the latest matching `history` row at or before each row's `time` as struct `output_col`.

    The struct is null if there is no match. `history` must be unique by join key and time.

    The history is packed into sorted pages of bounded size. Each row joins to the single page
    covering its time and searches it, which avoids join fan-out. The planner broadcasts a small
    history, so `df` is not shuffled; otherwise this is an equi-join whose skewed partitions
    adaptive query execution can split. Each row is compared with every page for its key, so
    split a long history with an additional join key, such as a time bucket.
    """
    entry = F.struct(
        "time", *(c for c in history.columns if c not in {*join_keys, "time"})
    )
    row_index = F.row_number().over(Window.partitionBy(*join_keys).orderBy("time")) - 1
    next_page_start = F.lead("page_from").over(
        Window.partitionBy(*join_keys).orderBy("page_from")
    )
    pages = (
        history.withColumn("page", truncated_div(row_index, page_entries))
        .groupBy(*join_keys, "page")
        .agg(
            F.min("time").alias("page_from"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .select(
            *(F.col(key).alias(f"page_{key}") for key in join_keys),
            "page_from",
            next_page_start.alias("page_until"),
            "entries",
        )
    )
    time = F.col("time")
    join_condition = (
        all_of(F.col(key) == F.col(f"page_{key}") for key in join_keys)
        & (time >= F.col("page_from"))
        & (F.col("page_until").isNull() | (time < F.col("page_until")))
    )
    joined = df.join(pages, join_condition, "left")
    indexed = with_prefix_length(
        joined, "entries", lambda e: e["time"] <= time, page_entries, "n_past"
    )
    return indexed.select(
        *df.columns, F.get("entries", F.col("n_past") - 1).alias(output_col)
    )
