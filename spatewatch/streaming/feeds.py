"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.sources.tables import SCHEMAS, read_table, table_path
from spatewatch.storage.files import HadoopPath
from spatewatch.storage.scratch import scratch_folder


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder using the input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def replay_table(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as several micro-batches to backfill a streaming job.

    A table with enough files is streamed directly. One with fewer files than batches is first
    range-partitioned by arrival time into a scratch folder.
    """
    df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    n_files = len(df.inputFiles())
    if 0 < n_files < n_batches:
        folder = scratch_folder(spark, table)
        n_files = n_batches * df.rdd.getNumPartitions()
        arrival_col = "issued_at" if "issued_at" in df.columns else "received_at"
        df.repartitionByRange(
            n_files, arrival_col, F.xxhash64(*df.columns)
        ).write.parquet(folder)
        _set_mtimes_in_name_order(HadoopPath(spark, folder))
    return read_feed(spark, folder, table, math.ceil(n_files / n_batches))


def _set_mtimes_in_name_order(folder: HadoopPath) -> None:
    """Set modification times in file name order, since the file source reads oldest first."""
    for epoch_seconds, name in enumerate(folder.names(), start=1):
        (folder / name).set_modified(1000 * epoch_seconds)
