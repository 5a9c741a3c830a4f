"""List and read a file or folder without silently skipping files.

By default, Spark's file sources skip empty files and names that start with an underscore or a
dot. They also ignore top-level files next to a partition folder such as ``year=2023``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from spatewatch.storage.files import HadoopPath
from spatewatch.storage.scratch import scratch_folder

# File name prefix for scratch copies of hidden files, which Spark would otherwise skip.
COPY_PREFIX = "copy"


@dataclass(frozen=True)
class FileListing:
    """Relative paths of the files at a location, excluding hidden subfolders."""

    folder: HadoopPath
    readable: list[str]
    empty: list[str]
    unmatched: list[str]
    roots: list[str]
    glob: str
    copies_marker: str

    @classmethod
    def of(cls, spark: SparkSession, path: str, patterns: Sequence[str]) -> FileListing:
        """List a single file of any name, or the files under a folder that match a pattern."""
        source = HadoopPath(spark, path)
        if not source.exists():
            raise FileNotFoundError(f"No such file or folder: {path}")
        folder, patterns = (
            (source.parent(), ["*"]) if source.is_file() else (source, patterns)
        )
        readable, empty, unmatched = [], [], []
        for name, size in source.file_sizes().items():
            matches = any(fnmatchcase(name, pattern) for pattern in patterns)
            (unmatched if not matches else readable if size else empty).append(name)

        marker = uuid4().hex
        hidden = [name for name in readable if _is_hidden(name)]
        roots = [str(source)] if len(hidden) < len(readable) else []
        if hidden:
            roots.append(scratch_folder(spark, marker))
            for name in hidden:
                copy_name = re.sub("([^/]+)$", rf"{COPY_PREFIX}\1", name)
                (folder / name).copy(HadoopPath(spark, roots[-1]) / copy_name)
        unmatched = [name for name in unmatched if not _is_hidden(name)]
        return cls(
            folder,
            readable,
            empty,
            unmatched,
            roots,
            f"{{{','.join(patterns)}}}",
            marker,
        )

    def load(self, reader: DataFrameReader) -> DataFrame:
        """Scan the readable files with a reader that has its format and options set."""
        escaped = [re.sub(r"([][{}*?\\])", r"\\\1", root) for root in self.roots]
        return reader.options(
            pathGlobFilter=self.glob, recursiveFileLookup="true"
        ).load(escaped)

    def relative_name(self) -> Column:
        """Return the path of each row's source file, relative to the folder."""
        encoded_path = F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        copy_name = F.substring_index(path, f"/{self.copies_marker}/", -1)
        original_name = F.regexp_replace(
            copy_name, f"(^|/){COPY_PREFIX}([^/]+)$", "$1$2"
        )
        relative_path = F.substr(
            path, F.lit(len(self.folder.absolute_path().rstrip("/")) + 2)
        )
        return F.when(copy_name != path, original_name).otherwise(relative_path)

    def url(self) -> Column:
        """Return the URI of each row's source file, with low per-row overhead."""
        file_path = F.col("_metadata.file_path")
        if not any(map(_is_hidden, self.readable)):
            return file_path
        is_copy = file_path.contains(self.copies_marker)
        return F.when(is_copy, self.full_name(self.relative_name())).otherwise(
            file_path
        )

    def full_name(self, relative_path: Column) -> Column:
        """Return the fully qualified URI of a file in the folder."""
        return F.concat(F.lit(f"{self.folder.address().rstrip('/')}/"), relative_path)


def _is_hidden(name: str) -> bool:
    return name.rpartition("/")[2].startswith(("_", "."))
