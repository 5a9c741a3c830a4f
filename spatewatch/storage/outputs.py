"""Publish a job's tables to its output folder."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spatewatch.storage.files import HadoopPath

log = logging.getLogger(__name__)

# Quotes are doubled, whitespace is kept and nulls are written as empty fields, so text round-trips.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class OutputFolder:
    """Publishes each table to a named subfolder, replacing the previous version.

    Tables are staged and moved into place when complete, so a failed write leaves the previous
    version intact. Nothing is deleted: replaced data is archived under ``_replaced``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = HadoopPath(spark, path)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return str(self._root / name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads from it."""
        staging_path = self._draft(name)
        df.write.parquet(str(staging_path))
        self._move_in(staging_path, name)
        return self._spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write and log a small table, such as one with a row per class or test year."""
        for row in self.write(name, df).collect():
            log.info("%s: %s", name, row.asDict())

    def read(self, name: str) -> DataFrame:
        """Read a previously written Parquet table."""
        return self._spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame, folder_per: str | None = None) -> str:
        """Write a CSV table with a header and return its path.

        If ``folder_per`` is set, partition by that column and overwrite only the partitions
        present in ``df``.
        """
        staging_path = self._draft(name)
        writer = df.write.options(**CSV_DIALECT)
        (writer.partitionBy(folder_per) if folder_per else writer).csv(
            str(staging_path)
        )
        if folder_per and (self._root / name).exists():
            for partition in staging_path.names():
                if partition.startswith(f"{folder_per}="):
                    self._move_in(staging_path / partition, f"{name}/{partition}")
        else:
            self._move_in(staging_path, name)
        return self.path(name)

    def _draft(self, name: str) -> HadoopPath:
        return self._root / f"_drafts/{name}-{uuid4().hex}"

    def _move_in(self, staging_path: HadoopPath, name: str) -> None:
        target = self._root / name
        if target.exists():
            target.rename(self._root / f"_replaced/{name}-{uuid4().hex}")
        staging_path.rename(target)
