"""Streams for a live traffic map: latest vehicle positions and rolling segment speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import average_speed, report_count
from milepost.functions.predicates import in_travel_lane
from milepost.operators.shuffles import sized_shuffle_partitions, task_count
from milepost.road import MINUTE, SEGMENT_KEYS
from milepost.sources.folders import Folder
from milepost.sources.scratch import create_scratch_path
from milepost.sources.stored import AppendTable, VersionedTable
from milepost.sources.tables import table_path
from milepost.streaming.clock import REPLAY_LATENESS
from milepost.streaming.job import StreamJob, StreamRun, replay_in
from milepost.streaming.replay import replay_archive

POSITION_SCHEMA = (
    "vid BIGINT, seq BIGINT, time BIGINT, speed INT, xway BIGINT, lane INT, dir INT, seg INT, "
    "pos INT, first_time BIGINT"
)
ROLLING_SCHEMA = "window_start BIGINT, xway BIGINT, dir INT, seg INT, n_reports BIGINT, avg_speed INT"


class PositionTable:
    """Each vehicle's latest report (by event time, then arrival order) and first-seen time.

    The table is merge-on-read: an upsert writes only the vehicles in its batch, and readers merge
    those into the latest snapshot. Every `compact_every` batches it compacts into a new snapshot
    instead. A run retains superseded parts until its next snapshot, for readers still using them.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 20) -> None:
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", POSITION_SCHEMA)
        self._changes = AppendTable(spark, f"{path}/changes", POSITION_SCHEMA)
        self._compact_every = compact_every
        self._written: list[Folder] = []
        self._superseded: list[Folder] = []

    def upsert(self, reports: DataFrame, batch_id: int) -> None:
        """Upsert a batch of reports. Late or duplicate reports never overwrite newer ones."""
        updates = reports.withColumn("first_time", F.col("time"))
        if batch_id % self._compact_every == 0:
            self._compact(updates, batch_id)
        else:
            self._append(updates, batch_id)

    def read(self) -> DataFrame:
        """Return the latest position of each vehicle."""
        if not self._unmerged_batches():
            return self._snapshots.read()
        # Each part has at most one row per vehicle, so even a pooled ID causes no skew here.
        stored = self._stored()
        return _newest(
            stored.repartition(task_count(stored.sparkSession, stored.count()), "vid")
        )

    def _append(self, updates: DataFrame, batch_id: int) -> None:
        with sized_shuffle_partitions(updates):
            part = self._changes.append(_newest(updates), batch_id)
        if part:
            self._written.append(part)

    def _compact(self, updates: DataFrame, batch_id: int) -> None:
        stored = self._stored()
        # A union uses the session of its left operand, and the stream's session is isolated.
        positions = updates.select(*stored.columns).union(stored)
        with sized_shuffle_partitions(positions):
            snapshot = self._snapshots.publish(_newest(positions), batch_id)
        if snapshot:
            for part in self._superseded:
                part.discard()
            self._superseded, self._written = self._written, [snapshot]

    def _stored(self) -> DataFrame:
        return self._changes.read_parts(self._unmerged_batches()).union(
            self._snapshots.read()
        )

    def _unmerged_batches(self) -> list[int]:
        first_unmerged = self._snapshots.next_number()
        return [
            batch_id
            for batch_id in self._changes.numbers()
            if batch_id >= first_unmerged
        ]


def _newest(positions: DataFrame) -> DataFrame:
    fields = ("speed", "xway", "lane", "dir", "seg", "pos")
    return (
        positions.groupBy("vid")
        .agg(
            F.max(F.struct("time", "seq", *fields)).alias("newest"),
            F.min("first_time").alias("first_time"),
        )
        .select(
            "vid",
            *(f"newest.{name}" for name in ("seq", "time", *fields)),
            "first_time",
        )
    )


def run_position_stream(
    spark: SparkSession, input_path: str, positions_path: str, run: StreamRun
) -> None:
    """Upsert incoming reports into a `PositionTable`. Late reports are never dropped."""
    job = StreamJob(spark, run, positions_path)
    positions = PositionTable(spark, positions_path)
    job.on_batch("positions", job.read_reports(input_path), positions.upsert)
    job.execute()


def run_rolling_speed_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run: StreamRun,
    *,
    lateness_seconds: int = 0,
    window_seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
) -> None:
    """Append each segment's average travel-lane speed for every sliding window as it closes."""
    job = StreamJob(spark, run, output_path)
    traffic = job.read_reports(input_path).filter(in_travel_lane())
    windows = job.clock(lateness_seconds).sliding(
        traffic, window_seconds, slide_seconds, *SEGMENT_KEYS
    )
    speeds = windows.agg(report_count(), average_speed())
    job.on_batch(
        "rolling-speeds", speeds, job.output(output_path, ROLLING_SCHEMA).append
    )
    job.execute()


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return each vehicle's last known position."""
    output_dir = create_scratch_path(spark, "positions")
    archive_path = table_path(data_dir, "position_reports")
    run_position_stream(
        spark, archive_path, f"{output_dir}/positions", replay_in(output_dir)
    )
    return PositionTable(spark, f"{output_dir}/positions").read()


def stream_rolling_segment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return five-minute average segment speeds, sliding every minute."""
    return replay_archive(
        spark,
        data_dir,
        run_rolling_speed_stream,
        ROLLING_SCHEMA,
        lateness_seconds=REPLAY_LATENESS,
    )
