"""Spark configuration for streaming queries."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from milepost.session import is_local

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# A no-data micro-batch is needed to emit the windows closed by the final rows.
_REQUIRED_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}

_DEFAULT_SETTINGS = {
    # Keep state on disk, checkpoint only the changelog, and avoid a lookup on every write.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle to avoid skew from pooled IDs.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
# Each task sorts or groups its entire split, and 16 MiB of Parquet holds over a million reports.
_MAX_SPLIT_BYTES = 2**24


def get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the required streaming settings, plus defaults for keys the session has not set."""
    defaults = _DEFAULT_SETTINGS | (
        _get_local_defaults(spark) if is_local(spark) else {}
    )
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return unset | _REQUIRED_SETTINGS


def get_read_settings(spark: SparkSession) -> dict[str, str]:
    """Return a split size cap, if needed, to keep tasks small in large micro-batches."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_SIZE).lower()
    ).groups()
    split_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return (
        {_SPLIT_SIZE: str(_MAX_SPLIT_BYTES)} if split_bytes > _MAX_SPLIT_BYTES else {}
    )


def _get_local_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        # State partitions are never coalesced, and each commits its own files in every batch.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # The default manager spawns several processes for each file rename on local disk.
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
