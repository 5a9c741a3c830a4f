"""A date-partitioned, merge-on-read table for frequent small updates."""

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from spatewatch.storage.dated_table import DatePartitionedTable, Transform

# Compact a partition once it has accumulated this many writes.
CHANGES_PER_COMPACTION = 16


class MergeOnReadTable:
    """A table whose upserts append only the incoming rows, so cost is independent of table size.

    ``resolve`` reduces the versions of each key to one row, and must be associative and
    idempotent. Keys must include the date column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str,
        resolve: Transform,
        grain: Literal["month", "year"] = "month",
    ) -> None:
        self.versions = DatePartitionedTable(spark, path, schema, dated_by, grain)
        self._resolve = resolve

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append versions of new or existing keys, then compact partitions at the threshold."""
        self.upsert_resolved(self._resolve(rows), batch)

    def upsert_resolved(self, rows: DataFrame, batch: int | None = None) -> None:
        """Upsert rows that are already unique by key, skipping the deduplication shuffle."""
        self.versions.append(rows, batch)
        self.versions.rewrite(
            self.versions.periods(CHANGES_PER_COMPACTION), self._resolve
        )

    def read(
        self, periods: Iterable[str] | None = None, key_filter: Transform | None = None
    ) -> DataFrame:
        """Read the current rows. ``key_filter`` may drop whole keys before versions are merged."""
        selected = set(self.versions.periods() if periods is None else periods)
        to_merge = selected.intersection(self.versions.periods(min_folders=2))
        compacted, uncompacted = (
            self.versions.read(sorted(subset)).transform(
                key_filter or (lambda rows: rows)
            )
            for subset in (selected - to_merge, to_merge)
        )
        return (
            compacted.unionByName(self._resolve(uncompacted)) if to_merge else compacted
        )
