"""Streaming detection of vehicles stopped in a travel lane.

A session window per vehicle and position would be simpler, but a moving vehicle would open a new
session with every report. Instead, one state row holds an ID's distinct observations per lane,
position bucket and period. When the period closes, only the few observations that repeat a
position are emitted, and those in ongoing dwells are carried over to the next micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import as_decimal, floor_div
from milepost.functions.predicates import in_travel_lane
from milepost.plans.safety.stops import POSITION_KEYS, STOP_MAX_GAP, STOP_MIN_TIMES
from milepost.road import FEET_PER_MILE, MINUTE
from milepost.session import cached
from milepost.sources.tables import read_table
from milepost.streaming.clock import REPLAY_LATENESS, EventClock
from milepost.streaming.job import StreamJob, StreamRun
from milepost.streaming.replay import replay_archive

_DWELL_KEY_SCHEMA = "vid BIGINT, xway BIGINT, dir INT, lane INT, pos INT"
STOP_SCHEMA = f"{_DWELL_KEY_SCHEMA}, start_time BIGINT, alert_time BIGINT, end_time BIGINT, n_times BIGINT"

_PERIOD_SECONDS = 10 * MINUTE
_POSITION_BUCKET_FEET = 5 * FEET_PER_MILE
# Number of most frequent IDs that a replay treats as pooled. This does not affect the result.
_BUSIEST = 100


def run_stop_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run: StreamRun,
    *,
    lateness_seconds: int = 0,
    pooled_ids: Sequence[int] = (),
) -> None:
    """Append a row for each stop once it has ended.

    `alert_time` is when the dwell first qualified as a stop. Duplicate reports count only once.

    `pooled_ids` (IDs shared by many tags) get one state row per position, which holds at most one
    observation per second regardless of the ID's volume. The list must not change between runs.
    """
    job = StreamJob(spark, run, output_path)
    stops = job.output(output_path, STOP_SCHEMA)
    open_dwells = job.state(
        "standing", f"{_DWELL_KEY_SCHEMA}, time BIGINT, is_last BOOLEAN"
    )

    def write_stops(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _sessionize_dwells(batch_df.unionByName(open_dwells.load(batch_id)))
        ) as observations:
            stops.append(_summarise_dwells(observations.filter("is_over")), batch_id)
            open_dwells.save(observations.filter(~F.col("is_over")), batch_id)

    traffic = job.read_reports(input_path).filter(in_travel_lane())
    repeated = _find_repeated_observations(
        traffic, job.clock(lateness_seconds), pooled_ids
    )
    job.on_batch("stops", repeated, write_stops)
    job.execute()


def _find_repeated_observations(
    traffic: DataFrame, clock: EventClock, pooled_ids: Sequence[int]
) -> DataFrame:
    """Return distinct observations that have another at the same position within `STOP_MAX_GAP`.

    `is_last` marks the end of a dwell. Each window is padded by the maximum gap on both sides, so
    it contains the neighbours of every observation in its period.
    """
    # Pack position and time into one integer. Two packed values are within the maximum gap if and
    # only if their positions are equal and their times are within that gap.
    window_seconds = _PERIOD_SECONDS + 2 * STOP_MAX_GAP
    radix = 2 * window_seconds
    packed = F.col("pos").cast("long") * radix + F.col("elapsed")
    lane_keys = ("vid", "xway", "dir", "lane")
    bucket_feet = F.when(F.col("vid").isin(list(pooled_ids)), 1).otherwise(
        _POSITION_BUCKET_FEET
    )
    bucketed = traffic.withColumn("stretch", floor_div("pos", bucket_feet))
    windows = clock.sliding(
        bucketed, window_seconds, _PERIOD_SECONDS, *lane_keys, "stretch"
    )
    observations = windows.agg(F.sort_array(F.collect_set(packed)).alias("seen"))

    def has_neighbour(offset: int) -> Column:
        neighbour = F.get("seen", F.col("index") + offset)
        return (F.abs(neighbour - F.col("packed")) <= STOP_MAX_GAP).eqNullSafe(True)

    elapsed = F.pmod("packed", F.lit(radix))
    in_period = (elapsed - STOP_MAX_GAP).between(0, _PERIOD_SECONDS - 1)
    return (
        observations.select("*", F.posexplode("seen").alias("index", "packed"))
        .filter(in_period & (has_neighbour(-1) | has_neighbour(1)))
        .select(
            *lane_keys,
            floor_div("packed", radix).alias("pos"),
            (as_decimal("window_no") * _PERIOD_SECONDS + elapsed)
            .cast("long")
            .alias("time"),
            (~has_neighbour(1)).alias("is_last"),
        )
    )


def _sessionize_dwells(observations: DataFrame) -> DataFrame:
    """Number the dwells per vehicle and position (`stay`) and flag completed ones (`is_over`)."""
    latest_first = Window.partitionBy("vid", *POSITION_KEYS).orderBy(F.desc("time"))
    numbered = observations.withColumn("stay", F.count_if("is_last").over(latest_first))
    return numbered.withColumn("is_over", F.col("stay") > 0)


def _summarise_dwells(observations: DataFrame) -> DataFrame:
    dwell_keys = ("vid", *POSITION_KEYS, "stay")
    row_number = F.row_number().over(Window.partitionBy(*dwell_keys).orderBy("time"))
    return (
        observations.withColumn(
            "alert_time", F.when(row_number == STOP_MIN_TIMES, F.col("time"))
        )
        .groupBy(*dwell_keys)
        .agg(
            F.min("time").alias("start_time"),
            F.max("alert_time").alias("alert_time"),
            F.max("time").alias("end_time"),
            F.count("*").alias("n_times"),
        )
        .filter(F.col("n_times") >= STOP_MIN_TIMES)
    )


def stream_stopped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return the vehicle stops detected in travel lanes."""
    id_counts = (
        read_table(spark, data_dir, "position_reports").groupBy("vid").count().dropna()
    )
    hot_ids = [
        row.vid for row in id_counts.orderBy(F.desc("count"), "vid").take(_BUSIEST)
    ]
    settings = {"lateness_seconds": REPLAY_LATENESS, "pooled_ids": hot_ids}
    return replay_archive(spark, data_dir, run_stop_stream, STOP_SCHEMA, **settings)
