"""Read NetCDF rainfall files and decode them into a long-format table of grid cells.

A *files* DataFrame has ``file_id``, ``file_path`` (relative to the folder) and ``file_bytes``.
Spark distributes the files across tasks, which decode them directly into Arrow batches.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spatewatch.functions.periods import Period
from spatewatch.sources.folders import FileListing
from spatewatch.sources.rain_grid import RainGrid, RejectedFileError
from spatewatch.storage.files import HadoopPath

SUFFIX = ".nc"
CELL_SCHEMA = (
    "file_id bigint, obs_time timestamp_ntz, lat double, lon double, rainfall_mm double"
)
CATALOG_SCHEMA = """
    file_id bigint, file_path string, status string, reason string, rain_variable string,
    n_steps bigint, n_cells bigint, first_time timestamp_ntz, last_time timestamp_ntz"""

CELLS_PER_BATCH = 50_000

# South, north, west and east, in degrees.
Bounds = tuple[float, float, float, float]
UNBOUNDED_EXTENT: Bounds = (-np.inf, np.inf, -np.inf, np.inf)


def read_grid_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one .nc file, or all files under a folder, keyed by a hash of the full path.

    Only top-level .nc files are loaded. Other files are included with empty content so that
    the catalog lists them as skipped.
    """
    listing = FileListing.of(spark, path, [f"*{SUFFIX}"])
    if HadoopPath(spark, path).is_file() and not str(path).endswith(SUFFIX):
        raise ValueError(f"Expected a {SUFFIX} file: {path}")
    if all("/" in name for name in listing.readable + listing.empty):
        raise ValueError(f"No {SUFFIX} file directly in {path}")

    relative_path = listing.relative_name()
    loaded_df = listing.load(spark.read.format("binaryFile")).where(
        ~relative_path.contains("/")
    )
    unread = (
        [name for name in listing.readable if "/" in name]
        + listing.empty
        + listing.unmatched
    )
    unread_df = spark.createDataFrame(pa.table({"name": pa.array(unread, pa.string())}))
    files = loaded_df.select(
        relative_path.alias("file_path"), F.col("content").alias("file_bytes")
    )
    file_id = F.xxhash64(listing.full_name(F.col("file_path"))).alias("file_id")
    return files.union(unread_df.select("name", F.lit(b""))).select(file_id, "*")


def build_catalog(files: DataFrame, *kept: str) -> DataFrame:
    """Return each file's status, rejection reason, coverage and ``kept`` passthrough columns."""
    schema = StructType(
        [*StructType.fromDDL(CATALOG_SCHEMA), *files.select(*kept).schema]
    )
    describe = partial(_describe_batches, schema=to_arrow_schema(schema), kept=kept)
    inspected_df = _filter_candidates(files, *kept).mapInArrow(describe, schema)
    skipped_df = files.where(~_is_candidate()).select(
        "file_id",
        "file_path",
        *kept,
        F.lit("skipped").alias("status"),
        F.lit(f"not a {SUFFIX} file directly in the folder").alias("reason"),
    )
    return inspected_df.unionByName(skipped_df, allowMissingColumns=True)


def filter_rejected_files(catalog: DataFrame) -> DataFrame:
    """Return the catalog's rejected and skipped files, with the reason for each."""
    return catalog.where(F.col("status") != "ok").select(
        "file_id", "file_path", "status", "reason"
    )


def decode_cells(
    files: DataFrame, period: Period | None = None, extent: Bounds = UNBOUNDED_EXTENT
) -> DataFrame:
    """Decode readable files into one row per file, time step and cell; missing values are null.

    Spark cannot push predicates down into Python, so the decoder filters on ``period`` and
    ``extent`` itself to avoid unpacking data outside them.
    """
    days = (period.first, period.day_after) if period else None
    decode = partial(_decode_batches, days=days, extent=tuple(extent))
    return _filter_candidates(files).mapInArrow(decode, CELL_SCHEMA)


def _is_candidate() -> Column:
    return F.col("file_path").endswith(SUFFIX) & ~F.col("file_path").contains("/")


def _filter_candidates(files: DataFrame, *kept: str) -> DataFrame:
    return files.where(_is_candidate()).select(
        "file_id", "file_path", "file_bytes", *kept
    )


def _describe_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, kept: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch.select(["file_id", "file_path", *kept]).to_pylist()
        for entry, content in zip(entries, batch["file_bytes"]):
            entry.update(_extract_coverage(content.as_py()))
        yield pa.RecordBatch.from_pylist(entries, schema)


def _extract_coverage(content: bytes) -> dict[str, object]:
    try:
        grid = RainGrid.open(content)
    except RejectedFileError as error:
        return {"status": error.status, "reason": str(error)}
    return {
        "status": "ok",
        "rain_variable": grid.rain_name,
        "n_steps": grid.times.size,
        "n_cells": grid.lats.size * grid.lons.size,
        "first_time": grid.times.min().item() if grid.times.size else None,
        "last_time": grid.times.max().item() if grid.times.size else None,
    }


def _decode_batches(
    batches: Iterator[pa.RecordBatch], days: tuple[date, date] | None, extent: Bounds
) -> Iterator[pa.RecordBatch]:
    """Decode files, buffering cells across small files to amortize the per-batch overhead."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["file_bytes"]):
            for block in _iter_cell_blocks(content.as_py(), days, extent):
                buffer.append((np.full(block[0].size, file_id, np.int64), *block))
                n_buffered += block[0].size
                if n_buffered >= CELLS_PER_BATCH:
                    yield _to_record_batch(buffer)
                    buffer, n_buffered = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _iter_cell_blocks(
    content: bytes, days: tuple[date, date] | None, extent: Bounds
) -> Iterator[tuple[np.ndarray, ...]]:
    try:
        grid = RainGrid.open(content)
    except RejectedFileError:
        return
    south, north, west, east = extent
    time_indices = np.arange(grid.times.size)
    if days:
        start, stop = map(np.datetime64, days)
        time_indices = time_indices[(grid.times >= start) & (grid.times < stop)]
    lat_indices = np.flatnonzero((grid.lats >= south) & (grid.lats <= north))
    lon_indices = np.flatnonzero((grid.lons >= west) & (grid.lons <= east))
    yield from grid.cells(time_indices, lat_indices, lon_indices)


def _to_record_batch(blocks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    *key_columns, rainfall = map(np.concatenate, zip(*blocks))
    columns = [*key_columns, pa.array(rainfall, mask=~np.isfinite(rainfall))]
    return pa.record_batch(
        columns, ["file_id", "obs_time", "lat", "lon", "rainfall_mm"]
    )
