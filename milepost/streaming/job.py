"""Shared infrastructure for streaming jobs: sources, exactly-once sinks and query lifecycle."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock
from time import monotonic
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from milepost.functions.predicates import is_complete
from milepost.session import session_settings
from milepost.sources.folders import Folder
from milepost.sources.lines import LineFormat, load_lines
from milepost.sources.sinks import require_new_paths
from milepost.sources.stored import AppendTable, StateTable
from milepost.sources.tables import SCHEMAS
from milepost.streaming.clock import EventClock
from milepost.streaming.settings import get_read_settings, get_stream_settings

Until = Literal["stopped", "caught_up", "end_of_input"]

_LOG = logging.getLogger(__name__)
# Spark retains progress for the last 100 micro-batches, so polling at this interval misses none.
_REPORT_SECONDS = 10

_ADAPTIVE = "spark.sql.adaptive.enabled"

# Starting a query temporarily changes the session config, so concurrent jobs must hold this lock.
_STARTING = Lock()

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, trigger options and stop condition (`until`) for a streaming run.

    * `stopped`: poll the input every `trigger_seconds` until interrupted.
    * `caught_up`: process the available input and return. Open windows remain for the next run.
    * `end_of_input`: process the available input and flush all open windows. This is final: the
      run can be repeated, but a windowed job fails if it then finds new files.
    """

    checkpoint_path: str
    until: Until = "stopped"
    max_files_per_trigger: int | None = None
    trigger_seconds: int = 10

    def __post_init__(self) -> None:
        if self.until not in get_args(Until):
            raise ValueError(
                f"until must be one of {get_args(Until)}, not {self.until!r}"
            )


def replay_in(folder: str) -> StreamRun:
    """Return a run configuration for bounded input, with its checkpoint under `folder`."""
    return StreamRun(f"{folder}/checkpoint", until="end_of_input")


class StreamJob:
    """One or more streaming queries that share a checkpoint directory and run together."""

    def __init__(
        self, spark: SparkSession, run: StreamRun, *output_paths: str | None
    ) -> None:
        self._spark = spark
        self._run = run
        self._checkpoint = Folder(spark, run.checkpoint_path)
        self._marker_folder = self._checkpoint / "end-of-input"
        self._queries: list[tuple[str, DataFrame, BatchHandler]] = []
        self._inputs: list[str] = []
        self._has_windows = False
        self._reported: dict[str, int] = {}
        # Batch IDs restart with a new checkpoint and would collide with those in existing output.
        if not self._marker_folder.exists():
            require_new_paths(spark, *output_paths)
        self._marker_folder.create()

    def read_lines(self, path: str, line_format: LineFormat) -> DataFrame:
        """Stream raw lines from `path`, without applying `assign_line_seq`."""
        return load_lines(self._reader(), self._watchable(path), line_format)

    def read_reports(self, path: str) -> DataFrame:
        """Stream Parquet files with the archive schema from `path`, dropping incomplete reports."""
        reader = self._reader().schema(SCHEMAS["position_reports"])
        return reader.parquet(self._watchable(path)).filter(is_complete())

    def end_markers(self) -> DataFrame:
        """Return the end-of-input marker stream, which is empty until the input has ended."""
        if self._run.until != "end_of_input" and not self._marker_folder.is_empty():
            raise ValueError(
                "this checkpoint's input has ended, so all new reports would be late"
            )
        self._has_windows = True
        return self._spark.readStream.text(self._marker_folder.path)

    def clock(self, lateness_seconds: int) -> EventClock:
        """Return an `EventClock` for event-time windows with the given allowed lateness."""
        return EventClock(self.end_markers(), lateness_seconds)

    def output(
        self,
        path: str,
        schema: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> AppendTable:
        """Create an output table to which each micro-batch appends under its batch ID."""
        table = AppendTable(
            self._spark,
            path,
            schema,
            file_format=file_format,
            partition_by=partition_by,
        )
        table.folder.create()
        return table

    def state(self, name: str, schema: str) -> StateTable:
        """Return a table in the checkpoint directory that persists state between micro-batches."""
        return StateTable(
            self._spark, (self._checkpoint / "carried" / name).path, schema
        )

    def on_batch(self, name: str, stream: DataFrame, handler: BatchHandler) -> None:
        """Register a query. After a failure, `handler` may be called again with its last batch."""
        self._queries.append((name, stream, handler))

    def execute(self) -> None:
        """Run all queries until the stop condition is met. If one fails, the others are stopped.

        Logs a warning for every micro-batch that drops late reports.
        """
        # File sources reread the session config every micro-batch, so keep these set for the run.
        with session_settings(self._spark, get_read_settings(self._spark)):
            if self._run.until == "end_of_input" and self._has_windows:
                self._settle_input()
                # The marker must not be read before the data. With no rate limit they share a batch.
                if self._run.max_files_per_trigger is not None:
                    self._run_queries()
                self._marker_folder.add_file("end\n")
            self._run_queries()

    def _settle_input(self) -> None:
        """Record the final list of input files, or reject new files if the input already ended."""
        manifest = self._checkpoint / "final-files"
        reader = self._spark.read.option("recursiveFileLookup", True)
        input_files = set(reader.text(self._inputs).inputFiles())
        if self._marker_folder.is_empty():
            manifest.add_file("\n".join(input_files))
        elif new_files := input_files - {
            row.value for row in reader.text(manifest.path).collect()
        }:
            raise ValueError(
                f"this checkpoint's input has ended, but {min(new_files)} has arrived since"
            )

    def _run_queries(self) -> None:
        started: list[StreamingQuery] = []
        try:
            for query in self._queries:
                started.append(self._start(*query))
            running, reported_at = started, monotonic()
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
                if monotonic() - reported_at > _REPORT_SECONDS:
                    self._report_drops(started)
                    reported_at = monotonic()
        finally:
            for query in started:
                if query.isActive:
                    query.stop()
            self._report_drops(started)

    def _report_drops(self, queries: Sequence[StreamingQuery]) -> None:
        """Log watermark drops. The count is a lower bound, as Spark aggregates by key first."""
        for progress in (
            progress for query in queries for progress in query.recentProgress
        ):
            dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped and progress.batchId > self._reported.get(progress.name, -1):
                self._reported[progress.name] = progress.batchId
                message = "%s, batch %d: dropped late reports for %d closed window(s)"
                _LOG.warning(message, progress.name, progress.batchId, dropped)

    def _start(
        self, name: str, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        # Spark disables adaptive query execution (AQE) for stateful streams. `handler` runs batch
        # queries, which rely on AQE to split skewed joins and to avoid writing small files.
        batch_settings = {_ADAPTIVE: self._spark.conf.get(_ADAPTIVE)}

        def handle_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            with session_settings(batch_df.sparkSession, batch_settings):
                handler(batch_df, batch_id)

        checkpoint = (self._checkpoint / "queries" / name).path
        writer = stream.writeStream.queryName(checkpoint).option(
            "checkpointLocation", checkpoint
        )
        if self._run.until == "stopped":
            writer = writer.trigger(
                processingTime=f"{self._run.trigger_seconds} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        with _STARTING, session_settings(self._spark, get_stream_settings(self._spark)):
            return writer.outputMode("append").foreachBatch(handle_with_aqe).start()

    def _reader(self) -> DataStreamReader:
        reader = self._spark.readStream
        if self._run.max_files_per_trigger is not None:
            reader = reader.option(
                "maxFilesPerTrigger", self._run.max_files_per_trigger
            )
        return reader

    def _watchable(self, path: str) -> str:
        """Register an input path. A file becomes a glob, as Spark watches directories and globs."""
        self._inputs.append(path)
        source = Folder(self._spark, path)
        return (
            f"{source.path[:-1]}[{source.path[-1]}]"
            if source.is_file()
            else source.path
        )
