"""Track reconstruction for vehicles that share a pooled or cloned id.

A report's speed is used to estimate the vehicle's position at its previous report. Each report is
linked to the report with the same id nearest to that position at that time, unless another report
matches it at a lower cost. A track is a chain of such links: one continuous drive by one vehicle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_div
from milepost.functions.predicates import in_exit_lane
from milepost.operators.components import connected_components
from milepost.plans.histories import heading
from milepost.plans.quality.tags import find_shared_ids
from milepost.road import (
    DAY,
    ENTRY_LANE,
    FEET_PER_MILE,
    HOUR,
    REPORT_FIELDS,
    REPORT_INTERVAL,
)
from milepost.sources.scratch import ScratchTable, materialize
from milepost.sources.tables import read_complete_reports

_OBSERVATION_COLUMNS = ["vid", "xway", "dir", "time", "lane", "pos"]

# Maximum position error for a link, in feet per second of its time gap.
_TOLERANCE = 40


class _LinkHypothesis(NamedTuple):
    """A hypothesis about how a vehicle moved since its previous report."""

    gap: int = REPORT_INTERVAL  # Seconds since the previous report.
    progress: int = (
        1  # Moved as reported (1), was stationary (0) or moved the opposite way (-1).
    )
    switched: bool = False  # Whether it changed carriageway at an interchange.
    penalty: int = (
        0  # Feet added to the position error, so near-ties favour likelier hypotheses.
    )


# For the few reports left unmatched by the default hypothesis. These cover tag clock drift, missing
# reports, waiting in an exit lane, a misreported direction and a change of expressway.
_FALLBACK_HYPOTHESES = [
    *(
        _LinkHypothesis(
            gap=(n_missing + 1) * REPORT_INTERVAL + drift,
            penalty=300 * n_missing + 200 * abs(drift),
        )
        for n_missing in range(3)
        for drift in range(-2, 3)
    ),
    _LinkHypothesis(progress=0, penalty=100),
    _LinkHypothesis(progress=-1, penalty=100),
    _LinkHypothesis(switched=True, penalty=200),
]


def split_into_tracks(reports: DataFrame, shared_ids: DataFrame) -> DataFrame:
    """Return the distinct reports of shared ids, with each track's lowest `seq` as `track_id`."""
    ids = materialize(shared_ids.select("vid"), "shared-ids")
    shared_reports = materialize(
        reports.join(ids, "vid", "semi").select("seq", *REPORT_FIELDS), "pooled"
    )
    observations = shared_reports.groupBy(*_OBSERVATION_COLUMNS).agg(
        F.min("seq").alias("node"), F.min_by("speed", "seq").alias("speed")
    )
    observations = materialize(observations, "sightings")

    with ScratchTable(
        _link_nodes(observations, observations, [_LinkHypothesis()]), "links"
    ) as default_links:
        track_ends = observations.join(
            default_links, F.col("node") == F.col("a"), "left_anti"
        )
        track_starts = observations.join(
            default_links, F.col("node") == F.col("b"), "left_anti"
        )
        links = default_links.union(
            _link_nodes(track_ends, track_starts, _FALLBACK_HYPOTHESES)
        )
        tracks = connected_components(links.hint("rebalance", "locality"))

    track_id = F.coalesce("component", "node").alias("track_id")
    labelled = observations.join(tracks, "node", "left").select(
        *_OBSERVATION_COLUMNS, track_id
    )
    return (
        shared_reports.distinct()
        .join(labelled, _OBSERVATION_COLUMNS)
        .select(*shared_reports.columns, "track_id")
    )


def _link_nodes(
    earlier: DataFrame, later: DataFrame, hypotheses: Sequence[_LinkHypothesis]
) -> DataFrame:
    """Build one-to-one links from a node `a` in `earlier` to a node `b` in `later`."""
    # All expressways use the same mile markers. A null `road` is a wildcard for any of them.
    road_key = F.xxhash64("xway", "dir")
    target_road_keys = F.array(road_key)
    if any(hypothesis.switched for hypothesis in hypotheses):
        target_road_keys = F.when(in_exit_lane(), target_road_keys).otherwise(
            F.array(road_key, F.lit(None))
        )
    target = F.struct("pos", "node").alias("target")
    targets = earlier.select(
        "vid", "time", "pos", F.explode(target_road_keys).alias("road"), target
    )

    hypothesis_structs = [
        F.struct(*(F.lit(v).alias(k) for k, v in h._asdict().items()))
        for h in hypotheses
    ]
    estimated_feet = F.col("speed").cast("long") * F.col("gap") * FEET_PER_MILE / HOUR
    displacement = F.col("progress") * F.coalesce(heading(), F.lit(1)) * estimated_feet
    probes = (
        later.filter(F.col("lane") != ENTRY_LANE)
        .select("*", F.inline(F.array(*hypothesis_structs)))
        .select(
            "vid",
            F.try_subtract("time", "gap").alias("time"),
            (F.col("pos") - displacement).alias("pos"),
            F.when(~F.col("switched"), road_key).alias("road"),
            F.col("node").alias("b"),
            F.xxhash64("vid", road_key, floor_div("time", DAY)).alias("locality"),
            "gap",
            "penalty",
        )
    )
    candidate_links = (
        _with_nearest_target(probes, targets)
        .filter(F.col("miss") <= _TOLERANCE * F.col("gap"))
        .withColumn("cost", F.col("miss") + F.col("penalty"))
    )
    return _select_best_links(
        _select_best_links(candidate_links, per="b", other="a"), per="a", other="b"
    )


def _with_nearest_target(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each probe's nearest target `a` and its position error `miss`, in feet.

    Probes and targets are unioned and sorted by position within each second, id and road, which
    avoids a pairwise join.
    """
    position_window = Window.partitionBy("time", "vid", "road").orderBy("pos", "target")

    def find_neighbour(window_function: str) -> Column:
        target = F.expr(f"{window_function}(target) IGNORE NULLS").over(position_window)
        position_error = F.abs(target["pos"] - F.col("pos")).alias("miss")
        return F.when(
            target.isNotNull(), F.struct(position_error, target["node"].alias("a"))
        )

    return (
        probes.unionByName(targets, allowMissingColumns=True)
        .withColumn("nearest", F.least(find_neighbour("lag"), find_neighbour("lead")))
        .filter(F.col("b").isNotNull())
        .select(*probes.columns, "nearest.*")
    )


def _select_best_links(candidate_links: DataFrame, per: str, other: str) -> DataFrame:
    best_links = candidate_links.groupBy(per).agg(
        F.min(F.struct("cost", other, "locality")).alias("best")
    )
    return best_links.select(per, "best.*").select("a", "b", "cost", "locality")


def split_shared_id_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reports of ids with implausible position jumps into single-vehicle tracks."""
    reports = read_complete_reports(spark, data_dir)
    return split_into_tracks(reports, find_shared_ids(reports))
