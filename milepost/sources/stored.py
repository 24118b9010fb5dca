"""Tables written incrementally across runs or micro-batches, as numbered partition directories.

Each partition is written to a hidden staging directory and committed by a single rename. Each
number is committed at most once, so retrying a failed step neither loses nor duplicates rows.
This requires a single writer per table and a file system with atomic directory renames.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.sources.folders import Folder
from milepost.sources.sinks import CSV_OPTIONS


class _NumberedPartitions:
    """A directory of partitions named `<label>=<number>` that share one schema."""

    label: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.options = CSV_OPTIONS if file_format == "csv" else {}

    def numbers(self) -> list[int]:
        """Return the committed partition numbers in ascending order."""
        return self.folder.numbered(self.label)

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def part(self, number: int) -> Folder:
        return self.folder / f"{self.label}={number}"

    def read_parts(self, numbers: Iterable[int]) -> DataFrame:
        """Read the partitions with the given numbers."""
        return self._read([self.part(number) for number in numbers])

    def _read(self, folders: Sequence[Folder], root: Folder | None = None) -> DataFrame:
        if not folders:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*nulls).filter(F.lit(False))
        reader = self.spark.read.schema(self.schema).format(self.file_format)
        reader = reader.options(basePath=(root or self.folder).path, **self.options)
        return reader.load([folder.path for folder in folders]).select(
            *self.schema.names
        )

    def _write(self, df: DataFrame, target: Folder) -> None:
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        typed_df.write.save(
            target.path, self.file_format, partitionBy=self.partition_by, **self.options
        )


class AppendTable(_NumberedPartitions):
    """An append-only table partitioned by batch number."""

    label = "batch"

    def append(self, df: DataFrame, batch: int | None = None) -> Folder | None:
        """Commit `df` under a batch number, by default the next. Return the new partition, if any.

        Empty batches and already committed batch numbers are skipped. The DataFrame is still
        evaluated, since a stateful stream commits its state only when its output is consumed.
        """
        target = self.part(self.next_number() if batch is None else batch)
        with target.draft() as staging_dir:
            self._write(df, staging_dir)
            if not target.exists() and self._has_rows(staging_dir):
                staging_dir.move_to(target)
                return target
        return None

    def _has_rows(self, staging_dir: Folder) -> bool:
        # Partition directories are only created when they have rows, so finding one avoids a read.
        if self.partition_by and not staging_dir.is_empty():
            return True
        return not self._read([staging_dir], root=staging_dir).isEmpty()

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read([self.folder] if self.folder.exists() else [])


class VersionedTable(_NumberedPartitions):
    """A table in which each version is a full snapshot. Earlier versions remain readable."""

    label = "version"

    def publish(self, df: DataFrame, version: int | None = None) -> Folder | None:
        """Commit a version, by default the next. Return its directory, or `None` if it existed."""
        target = self.part(self.next_number() if version is None else version)
        if target.exists():
            return None
        with target.draft() as staging_dir:
            self._write(df, staging_dir)
            staging_dir.move_to(target)
        return target

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below `before`, if given). Return no rows if there is none."""
        versions = [
            number for number in self.numbers() if before is None or number < before
        ]
        return self.read_parts(versions[-1:])


class StateTable:
    """State persisted between micro-batches.

    A retried batch only needs the previous batch's state, so older versions written by the
    current run are deleted as new ones are saved.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._versions = VersionedTable(spark, path, schema)
        self._saved_here: deque[Folder] = deque()

    def load(self, batch: int) -> DataFrame:
        """Load the latest state saved before `batch`. The state is empty for the first batch."""
        return self._versions.read(before=batch)

    def save(self, df: DataFrame, batch: int) -> None:
        """Save a batch's state for the next batch to load."""
        if version_dir := self._versions.publish(df, batch):
            self._saved_here.append(version_dir)
        if len(self._saved_here) > 2:
            self._saved_here.popleft().discard()


class PartitionedTable(_NumberedPartitions):
    """A table partitioned by an integer column. A version replaces only the partitions it contains.

    The stored versions are listed once, when the table is opened.
    """

    label = "version"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_col: str
    ) -> None:
        super().__init__(spark, path, schema, partition_by=[partition_col])
        self._divided_by = partition_col
        self._newest: dict[int, int] = {}
        self.last_version: int | None = None
        for version in self.numbers():
            self._take_in(version)

    def publish(self, df: DataFrame, version: int) -> None:
        """Replace the partitions present in `df`. Version numbers must be strictly increasing."""
        with self.part(version).draft() as staging_dir:
            self._write(df, staging_dir)
            staging_dir.move_to(self.part(version))
        self._take_in(version)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version of the given partitions (default: all), pruning the others."""
        keys = (
            self._newest.keys()
            if partitions is None
            else self._newest.keys() & set(partitions)
        )
        return self._read(
            [self.part(self._newest[k]) / f"{self._divided_by}={k}" for k in keys]
        )

    def _take_in(self, version: int) -> None:
        self._newest |= dict.fromkeys(
            self.part(version).numbered(self._divided_by), version
        )
        self.last_version = version
