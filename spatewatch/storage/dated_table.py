"""A Parquet table partitioned by month or year that supports appends and upserts."""

from collections.abc import Callable, Iterable, Sequence
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spatewatch.storage.commits import Commit, CommitLog
from spatewatch.storage.files import HadoopPath
from spatewatch.storage.scratch import cached

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of folders per partition before an append compacts it.
MAX_FOLDERS = 100


class DatePartitionedTable:
    """A table partitioned by period, with a commit log that tracks the active folders.

    Updates are copy-on-write: only the affected partitions are rewritten, to new folders that
    become visible on commit. Nothing is deleted, so readers of an earlier version are safe;
    ``superseded_folders`` lists what a retention job may remove. Partitions are named by the
    period's start date, so their count is bounded by the date range, not the data volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str,
        grain: Literal["month", "year"] = "month",
    ) -> None:
        self._spark = spark
        self._data = f"{path}/data"
        self._log = CommitLog(spark, f"{path}/commits")
        self._schema = StructType.fromDDL(schema)
        self._dated_by = dated_by
        self.period = F.trunc(F.col(dated_by).cast("date"), grain).alias("period")

    def periods(self, min_folders: int = 1) -> list[str]:
        """Return the non-empty partitions that have at least ``min_folders`` folders."""
        manifest = self._log.latest().record.get("periods", {})
        return sorted(
            period
            for period, write_ids in manifest.items()
            if len(write_ids) >= min_folders
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self.periods()

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        return self._log.latest().record.get("batch", -1)

    def changed_since(self, version: int) -> tuple[int, list[str]]:
        """Return the current version and the partitions changed since ``version``."""
        latest = self._log.latest()
        new, old = (
            commit.record.get("periods", {})
            for commit in (latest, self._log.at(version))
        )
        changed = [
            period for period in {**old, **new} if new.get(period) != old.get(period)
        ]
        return latest.version, sorted(changed)

    def periods_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        periods = (
            rows.select(self.period).distinct().select(F.col("period").cast("string"))
        )
        return sorted(row.period for row in periods.collect())

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        return self._scan(self._log.latest(), periods)

    def append(
        self, rows: DataFrame, batch: int | None = None, *, in_place: bool = False
    ) -> None:
        """Append rows, compacting any partition that has reached ``MAX_FOLDERS`` folders.

        ``in_place`` skips the shuffle; use it when each task already holds only a few periods.
        """
        base_commit = self._log.latest()
        manifest = base_commit.record.get("periods", {})
        to_compact = [
            period
            for period, write_ids in manifest.items()
            if len(write_ids) >= MAX_FOLDERS
        ]
        rows = rows.select(*self._schema.names)
        if to_compact:
            rows = rows.unionByName(self._scan(base_commit, to_compact))
        self._commit(base_commit, rows, to_compact, batch, in_place and not to_compact)

    def rewrite(
        self, periods: Sequence[str], transform: Transform, batch: int | None = None
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to them."""
        if periods:
            base_commit = self._log.latest()
            self._commit(
                base_commit, transform(self._scan(base_commit, periods)), periods, batch
            )

    def merge(
        self, rows: DataFrame, resolve: Transform, batch: int | None = None
    ) -> None:
        """Union ``rows`` with their existing partitions, apply ``resolve`` and write the result."""
        rows = rows.select(*self._schema.names)
        if self.is_empty():
            self.append(resolve(rows), batch)
            return
        with cached(rows):
            periods = self.periods_of(rows)
            self.rewrite(
                periods, lambda existing: resolve(existing.unionByName(rows)), batch
            )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch: int | None = None
    ) -> None:
        """Insert or replace rows by ``keys``, which must include the date column."""
        rows = rows.select(*self._schema.names)
        if self.is_empty():
            self.append(rows, batch)
            return

        def replace_matches(existing: DataFrame) -> DataFrame:
            return existing.join(rows, list(keys), "left_anti").unionByName(rows)

        with cached(rows):
            self.rewrite(self.periods_of(rows), replace_matches, batch)

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return new rows using a null-safe anti join on ``keys``, which must include the date."""
        if self.is_empty():
            return rows
        existing = self.read_around(rows).alias("stored")
        join_condition = [
            F.col(f"new.{key}").eqNullSafe(F.col(f"stored.{key}")) for key in keys
        ]
        return rows.alias("new").join(existing, join_condition, "left_anti")

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` fall in, filtered to the date range of ``rows``."""
        if self.is_empty():
            return self.read()
        date = F.col(self._dated_by)
        bounds = rows.groupBy(self.period).agg(
            F.min(date).alias("low"), F.max(date).alias("high")
        )
        bounds = bounds.select(
            *[F.col(name).cast("string") for name in bounds.columns]
        ).collect()
        if not bounds:
            return self.read([])
        periods, min_dates, max_dates = zip(*bounds)
        dtype = self._schema[self._dated_by].dataType
        in_range = date.between(
            F.lit(min(min_dates)).cast(dtype), F.lit(max(max_dates)).cast(dtype)
        )
        return self.read(periods).filter(in_range)

    def superseded_folders(self) -> list[str]:
        """List partition folders unused by the current version. Call only with no active writer."""
        manifest = self._log.latest().record.get("periods", {})
        return [
            self._folder(write_id, period)
            for write_id in HadoopPath(self._spark, self._data).names()
            for period in self._periods_in(write_id)
            if write_id not in manifest.get(period, [])
        ]

    def _scan(self, commit: Commit, periods: Iterable[str] | None) -> DataFrame:
        manifest = commit.record.get("periods", {})
        selected = manifest if periods is None else periods
        paths = [
            self._folder(write_id, period)
            for period in selected
            for write_id in manifest.get(period, [])
        ]
        if not paths:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(0).select(*nulls).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(
        self,
        base_commit: Commit,
        rows: DataFrame,
        replaced_periods: Sequence[str],
        batch: int | None,
        in_place: bool = False,
    ) -> None:
        write_id = uuid4().hex
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self._schema
        ]
        output_df = rows.select(*typed_columns, self.period)
        (
            (output_df if in_place else output_df.hint("rebalance", "period"))
            .sortWithinPartitions("period", self._dated_by)
            .write.partitionBy("period")
            .parquet(f"{self._data}/{write_id}")
        )
        base_manifest = base_commit.record.get("periods", {})
        manifest = {
            period: ids
            for period, ids in base_manifest.items()
            if period not in replaced_periods
        }
        for period in self._periods_in(write_id):
            manifest[period] = [*manifest.get(period, []), write_id]
        batch = base_commit.record.get("batch", -1) if batch is None else batch
        self._log.append({"periods": manifest, "batch": batch}, after=base_commit)

    def _periods_in(self, write_id: str) -> list[str]:
        names = HadoopPath(self._spark, f"{self._data}/{write_id}").names()
        return [
            name.removeprefix("period=") for name in names if name.startswith("period=")
        ]

    def _folder(self, write_id: str, period: str) -> str:
        return f"{self._data}/{write_id}/period={period}"
