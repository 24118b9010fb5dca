"""Streaming alerts for patrols.

Both jobs depend on event-time order rather than arrival order, so reports are buffered in the
state store until their one-minute window closes. Each micro-batch then emits only reports that
are later than all previously emitted ones, and saves a small amount of state for the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import safe_subtract, floor_div
from milepost.functions.predicates import in_exit_lane
from milepost.operators.asof import as_of_join
from milepost.operators.spacing import throttle_events
from milepost.plans.core.radar import STANDARD_RADAR, Radar
from milepost.plans.enforcement.offences import filter_above_posted_limit
from milepost.road import MINUTE, SEGMENT_KEYS
from milepost.session import cached
from milepost.sources.tables import read_table
from milepost.streaming.clock import REPLAY_LATENESS
from milepost.streaming.job import StreamJob, StreamRun
from milepost.streaming.replay import replay_archive

ALERT_SCHEMA = "seq BIGINT, time BIGINT, vid BIGINT, xway BIGINT, dir INT, seg INT, speed INT, speed_limit INT"
SPEEDER_EXIT_SCHEMA = (
    "seq BIGINT, vid BIGINT, xway BIGINT, exit_time BIGINT, exit_seg INT, hit_time BIGINT, "
    "hit_speed INT"
)


def run_alert_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run: StreamRun,
    *,
    segments: DataFrame,
    lateness_seconds: int = 0,
    quiet_seconds: int = 10 * MINUTE,
) -> None:
    """Append an alert when a vehicle exceeds the posted limit, with a `quiet_seconds` cooldown.

    Offences during a vehicle's cooldown are suppressed and do not extend it.
    """
    job = StreamJob(spark, run, output_path)
    sink = job.output(output_path, ALERT_SCHEMA)
    cooldown_state = job.state("quiet-vehicles", "vid BIGINT, time BIGINT")

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Each vehicle's previous alert sorts first, with a null `seq`, which restores its cooldown.
        events = batch_df.unionByName(
            cooldown_state.load(batch_id), allowMissingColumns=True
        )
        with cached(events), cached(
            throttle_events(events, "vid", quiet_seconds)
        ) as alerts:
            events.count()  # Materialize the cache so a second scan does not update state again.
            sink.append(alerts.filter(F.col("seq").isNotNull()), batch_id)
            cooldown_state.save(_filter_recent_events(alerts, quiet_seconds), batch_id)

    offences = filter_above_posted_limit(job.read_reports(input_path), segments)
    detail_cols = ("seq", *SEGMENT_KEYS, "speed", "speed_limit")
    by_second = job.clock(lateness_seconds).tumbling(offences, MINUTE, "vid", "time")
    first_per_second = by_second.agg(
        *(F.min_by(name, "seq").alias(name) for name in detail_cols)
    )
    job.on_batch(
        "alerts", first_per_second.select("vid", "time", *detail_cols), write_alerts
    )
    job.execute()


def run_speeder_exit_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run: StreamRun,
    *,
    radar: Radar = STANDARD_RADAR,
    lateness_seconds: int = 0,
    within_seconds: int = 15 * MINUTE,
) -> None:
    """Append exit-lane reports matched to the vehicle's radar hit in the prior `within_seconds`.

    A stream-stream join would pair every hit of a shared vehicle ID with every one of its exits.
    An as-of join instead matches each exit to only the latest preceding hit.
    """
    job = StreamJob(spark, run, output_path)
    sink = job.output(output_path, SPEEDER_EXIT_SCHEMA)
    hit_state = job.state(
        "recent-hits", "vid BIGINT, xway BIGINT, time BIGINT, hit_speed INT"
    )

    def write_speeder_exits(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()  # Materialize the cache, or both sides of the join would update state.
            previous_hits = hit_state.load(batch_id)
            hits = batch_df.filter(F.col("hit_speed").isNotNull())
            hits = previous_hits.union(hits.select(*previous_hits.columns))
            exits = batch_df.filter(F.col("exit_seq").isNotNull())
            sink.append(_match_exits(exits, hits, within_seconds), batch_id)
            hit_state.save(_filter_recent_events(hits, within_seconds), batch_id)

    # The state store holds one row per exit report, and one per vehicle and second for radar hits.
    events = job.read_reports(input_path).filter(in_exit_lane() | radar.catches())
    event_types = F.array(
        F.struct(in_exit_lane().alias("applies"), F.col("seq").alias("exit_seq")),
        F.struct(
            radar.catches().alias("applies"), F.lit(None).cast("long").alias("exit_seq")
        ),
    )
    events = events.select("*", F.inline(event_types)).filter("applies")
    keys = ("vid", "xway", "time", "exit_seq")
    by_event = job.clock(lateness_seconds).tumbling(events, MINUTE, *keys)
    buffered = by_event.agg(
        F.max_by("seg", "seq").alias("exit_seg"),
        F.when(F.col("exit_seq").isNull(), F.max_by("speed", "seq")).alias("hit_speed"),
    )
    job.on_batch(
        "speeder-exits",
        buffered.select(*keys, "exit_seg", "hit_speed"),
        write_speeder_exits,
    )
    job.execute()


def _match_exits(exits: DataFrame, hits: DataFrame, within_seconds: int) -> DataFrame:
    """Join each exit to the latest preceding radar hit within `within_seconds`.

    A matching hit falls in the exit's time bucket or the previous one, so the bucket is added to
    the join key to reduce skew from shared vehicle IDs.
    """
    period = floor_div("time", max(within_seconds, MINUTE))
    hits = hits.withColumn("period", F.explode(F.array(period, period + 1)))
    shifted_exits = exits.withColumns(
        {"period": period, "exit_time": F.col("time"), "time": safe_subtract("time", 1)}
    )
    return (
        as_of_join(shifted_exits, hits, ["vid", "xway", "period"], "hit")
        .filter(safe_subtract("exit_time", "hit.time") <= within_seconds)
        .select(
            F.col("exit_seq").alias("seq"),
            "vid",
            "xway",
            "exit_time",
            "exit_seg",
            F.col("hit.time").alias("hit_time"),
            "hit.hit_speed",
        )
    )


def _filter_recent_events(events: DataFrame, retention_seconds: int) -> DataFrame:
    """Keep events less than `retention_seconds` older than the latest event."""
    max_time = events.agg(F.max("time")).scalar()
    return events.filter(safe_subtract(max_time, "time") < retention_seconds)


def stream_posted_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return speeding alerts, at most one per vehicle every ten minutes."""
    return replay_archive(
        spark,
        data_dir,
        run_alert_stream,
        ALERT_SCHEMA,
        segments=read_table(spark, data_dir, "road_segments"),
        lateness_seconds=REPLAY_LATENESS,
    )


def stream_speeder_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return the exits of vehicles caught by the standard radar."""
    return replay_archive(
        spark,
        data_dir,
        run_speeder_exit_stream,
        SPEEDER_EXIT_SCHEMA,
        lateness_seconds=REPLAY_LATENESS,
    )
