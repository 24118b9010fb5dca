"""Write-once outputs that are committed atomically and never overwrite existing data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from milepost.sources.folders import Folder

# Results are plain comma-separated values, without a header or quoting.
CSV_OPTIONS = {"header": "false", "quote": ""}


def require_new_paths(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast if an output path already exists or is given more than once."""
    folders = [Folder(spark, path) for path in paths if path is not None]
    if len({folder.path for folder in folders}) < len(folders):
        raise ValueError("every output needs a path of its own")
    for folder in folders:
        if folder.exists():
            raise FileExistsError(f"{folder.path} already exists")


@contextmanager
def new_outputs(spark: SparkSession, *paths: str | None) -> Iterator[list[str | None]]:
    """Yield a hidden staging path for each output path and commit them all on exit.

    If the block or a commit fails, all outputs are rolled back so they cannot block the next run.
    """
    require_new_paths(spark, *paths)
    with ExitStack() as cleanup:
        targets = {path: Folder(spark, path) for path in paths if path is not None}
        staging = {
            path: cleanup.enter_context(target.draft())
            for path, target in targets.items()
        }
        yield [None if path is None else staging[path].path for path in paths]
        with ExitStack() as rollback:
            for path, staging_dir in staging.items():
                staging_dir.move_to(targets[path])
                rollback.callback(targets[path].discard)
            rollback.pop_all()


def save_to_new_path(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Save with a configured writer. A failed write leaves no partial output to block a retry."""
    with new_outputs(spark, path) as (staging_path,):
        writer.save(staging_path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV in column order, one file per task."""
    save_to_new_path(
        df.sparkSession, df.write.format("csv").options(**CSV_OPTIONS), path
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV output written by `write_csv` or a streaming job."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, mode="FAILFAST", recursiveFileLookup=True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a Parquet table and return that table."""
    save_to_new_path(df.sparkSession, df.write.format("parquet"), path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
