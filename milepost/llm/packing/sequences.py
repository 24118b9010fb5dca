"""Assign each piece a sequence and an offset within it.

Only the length histogram is collected to the driver. The resulting plan gives the position of the
n-th piece of each length, so pieces only need a row number partitioned by length.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.arguments import require_integer
from milepost.llm.packing.configurations import Configuration, plan_sequences
from milepost.operators.search import with_prefix_length
from milepost.operators.slices import with_row_number
from milepost.sources.scratch import materialize

_RUN_FIELDS = ("rank", "sequence_id", "per_sequence", "offset")


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add `sequence_id` and `offset` to each row. `length` must be between 1 and `capacity`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Duplicate rows are packed
    individually, and existing `sequence_id` and `offset` columns are replaced.
    """
    require_integer("capacity", capacity, minimum=1)
    pieces = pieces.drop("sequence_id", "offset")
    indexed = pieces.select(
        F.struct("*").alias("piece"),
        F.col("length").cast("long"),
        F.monotonically_increasing_id().alias("row"),
    )
    indexed = materialize(indexed, "pieces")
    histogram = dict(indexed.groupBy("length").count().limit(capacity + 1).collect())
    runs = _runs_by_length(plan_sequences(histogram, capacity))
    run_type = pa.list_(pa.struct(dict.fromkeys(_RUN_FIELDS, pa.int64())))
    columns = [pa.array(runs.keys(), pa.int64()), pa.array(runs.values(), run_type)]
    # Safe to broadcast: the plan size is bounded by the capacity, regardless of the piece count.
    plan = F.broadcast(
        pieces.sparkSession.createDataFrame(pa.table(columns, ["length", "runs"]))
    )

    ranked = with_row_number(indexed, ["length"], ["row"], "rank").join(plan, "length")
    max_runs = max(map(len, runs.values()), default=0)
    matched = with_prefix_length(
        ranked, "runs", lambda run: run["rank"] <= F.col("rank"), max_runs, "n"
    )
    run = F.element_at("runs", F.col("n"))
    index_in_run = F.col("rank") - run["rank"]
    return matched.select(
        "piece.*",
        (run["sequence_id"] + F.floor(index_in_run / run["per_sequence"])).alias(
            "sequence_id"
        ),
        (run["offset"] + index_in_run % run["per_sequence"] * F.col("length")).alias(
            "offset"
        ),
    )


def _runs_by_length(
    plan: Counter[Configuration],
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Map each length to runs of (first rank, first sequence id, pieces per sequence, offset)."""
    runs, ranks, sequence_id = {}, Counter(), 0
    for configuration, copies in plan.items():
        offset = 0
        for length, n in Counter(configuration).items():
            runs.setdefault(length, []).append(
                (ranks[length] + 1, sequence_id, n, offset)
            )
            ranks[length] += n * copies
            offset += n * length
        sequence_id += copies
    return runs
