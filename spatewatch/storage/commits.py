"""A versioned commit log for publishing output atomically.

Data is first written to its own folder and becomes current only when a commit record references
that folder, so a job that fails midway leaves the previous version readable.
"""

import json
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from spatewatch.storage.files import HadoopPath


class Commit(NamedTuple):
    """A commit record and its version. Version 0 is the empty state before the first commit."""

    version: int
    record: dict[str, Any]


class CommitLog:
    """A single-writer log stored as a folder of JSON records, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopPath(spark, path)

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing a long log."""
        low, high = 0, 1
        while self._file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._file(mid).exists() else (low, mid)
        return self.at(low)

    def at(self, version: int) -> Commit:
        """Return the commit with the given version."""
        return Commit(
            version, json.loads(self._file(version).read_text()) if version else {}
        )

    def append(self, record: dict[str, Any], after: Commit | None = None) -> None:
        """Commit a record; raise FileExistsError if another writer committed since ``after``."""
        after = self.latest() if after is None else after
        temp_file = self._folder / f"draft-{uuid4().hex}"
        temp_file.create(json.dumps(record, indent=1, sort_keys=True))
        temp_file.rename(self._file(after.version + 1))

    def _file(self, version: int) -> HadoopPath:
        return self._folder / f"{version:010d}.json"
