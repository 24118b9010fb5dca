"""Fault injection helpers for testing how a job recovers when rerun after a failure."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from milepost.sources.folders import Folder


@contextmanager
def crash_before_publishing(pattern: str) -> Iterator[None]:
    """Inject an error before a path matching `pattern` is published. The block must raise it."""
    original_move_to = Folder.move_to

    def move_or_crash(source: Folder, target: Folder) -> None:
        if re.search(pattern, target.path):
            raise RuntimeError("staged crash")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(Folder, "move_to", move_or_crash)
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zeros, so that any job that reads them fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)
