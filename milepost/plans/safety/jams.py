"""Traffic jam detection by clustering slow cells that are adjacent in space or time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_div
from milepost.operators.components import connected_components
from milepost.plans.cells import CELL, SLOT_SECONDS, traffic_cells
from milepost.road import DAY
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_complete_reports


def find_jams(reports: DataFrame, slow_below: int = 40) -> DataFrame:
    """Return one row per jam, with its range of time slots and segments.

    A cell is slow if its mean speed is below `slow_below`. Slow cells on the same carriageway are
    adjacent if they are one segment or one slot apart. Each connected component is one jam.
    """
    slow_cells = traffic_cells(reports).filter(F.col("mean_speed") < slow_below)
    # Materialize the nondeterministic node ids before use, so a task retry cannot change them.
    cells = materialize(
        slow_cells.withColumn("node", F.monotonically_increasing_id()), "slow-cells"
    )
    components = connected_components(_build_adjacency_edges(cells))
    return (
        cells.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("jam"), "xway", "dir")
        .agg(
            F.min("slot").alias("first_slot"),
            F.min_by("seg", F.struct("slot", "seg")).alias("first_seg"),
            F.max("slot").alias("last_slot"),
            F.min("seg").alias("min_seg"),
            F.max("seg").alias("max_seg"),
            F.count("*").alias("n_cells"),
            F.sum("n_reports").alias("n_reports"),
        )
        .drop("jam")
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build adjacency edges, partitioned by carriageway and day so most jams stay in one task."""
    seg = F.col("seg").cast("long")
    slot = F.col("slot")
    neighbours = F.array(
        F.struct((seg + 1).alias("seg"), slot),
        F.struct(seg.alias("seg"), (slot + 1).alias("slot")),
    )
    return (
        cells.select("xway", "dir", F.inline(neighbours), F.col("node").alias("a"))
        .join(cells.select(*CELL, F.col("node").alias("b")), list(CELL))
        .repartition("xway", "dir", floor_div("slot", DAY // SLOT_SECONDS))
    )


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all jams of traffic below 40 mph, with their extent and duration."""
    return find_jams(read_complete_reports(spark, data_dir))
