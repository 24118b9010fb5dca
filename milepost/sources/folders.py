"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper with the file operations that restartable jobs need."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_empty(self) -> bool:
        """Return whether the folder is empty, ignoring the hidden entries that Spark skips."""
        return not self._files.globStatus((self / "[^_.]*")._path)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def numbered(self, key: str) -> list[int]:
        """Return the numbers of the subfolders named `<key>=<number>`, in ascending order."""
        entries = self._files.globStatus((self / f"{key}=*")._path) or []
        return sorted(
            int(entry.getPath().getName().partition("=")[2]) for entry in entries
        )

    def add_file(self, text: str) -> None:
        """Write a small, uniquely named file atomically, so readers never see a partial write."""
        name = uuid4().hex
        temp_file = self / f"_{name}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        target._made_here = self._made_here

    def discard(self) -> None:
        """Delete this folder, which must be a staging or temporary folder created by this run."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a staging folder for this folder's contents, under a hidden sibling.

        Move the staging folder to this path to publish it in a single rename. Anything still
        staged when the block exits is deleted.
        """
        parent = Folder(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )
        staging_root = parent._new_child("_draft")
        try:
            yield staging_root._new_child("contents")
        finally:
            staging_root.discard()

    def new_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_folder = self._new_child(prefix).create()
        self._files.deleteOnExit(temp_folder._path)
        return temp_folder

    def _new_child(self, prefix: str) -> Folder:
        child = self / f"{prefix}-{uuid4().hex}"
        child._made_here = True
        return child
