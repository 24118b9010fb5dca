"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from milepost.session import is_local
from milepost.sources.folders import Folder


def _create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return Folder(spark, root).new_temporary(f"milepost-{label}")


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return _create_scratch_folder(spark, label).path


class ScratchTable:
    """A DataFrame materialized to scratch storage.

    This truncates the lineage without tying the result to an executor. It also gives the planner
    the actual size, so a later join broadcasts the table if it is small and shuffles it if not.
    As a context manager, it returns the DataFrame and deletes its files on exit.
    """

    def __init__(
        self, df: DataFrame, label: str, partition_by: str | None = None
    ) -> None:
        spark = df.sparkSession
        self._folder = _create_scratch_folder(spark, label)
        path = f"{self._folder.path}/rows"
        df.write.parquet(path, partitionBy=partition_by)
        self.rows = spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def discard(self) -> None:
        """Delete the scratch files. The DataFrame cannot be read afterwards."""
        self._folder.discard()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to a `ScratchTable` that is kept until the application exits."""
    return ScratchTable(df, label).rows
