"""Corpus-wide counts of hashed features."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import iter_chunks


def count_by_class(
    df: DataFrame,
    count_features: Callable[[pa.Array], np.ndarray],
    n_classes: int,
    n_buckets: int,
) -> np.ndarray:
    """Sum `count_features(texts)` per class id over a DataFrame with `class` and `text` columns.

    Counts are pre-aggregated per partition and then summed by Spark, so the data collected to the
    driver is bounded by the size of the result, regardless of corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for chunk in iter_chunks(batches):
            classes = chunk["class"].to_numpy()
            texts = chunk["text"].fill_null("")
            for class_id in np.unique(classes):
                totals[int(class_id)] += count_features(
                    texts.filter(classes == class_id)
                )
        for class_id, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {"cell": class_id * n_buckets + buckets, "n": total[buckets]}
            )

    partial_df = df.select("class", "text").mapInArrow(
        count_partition, "cell BIGINT, n BIGINT"
    )
    cell_totals = partial_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_classes * n_buckets, np.int64)
    counts[cell_totals["cell"].to_numpy()] = cell_totals["n"].to_numpy()
    return counts.reshape(n_classes, n_buckets)
