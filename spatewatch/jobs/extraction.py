"""Extract per-region rainfall time series from NetCDF grids."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spatewatch.concurrency import run_concurrently
from spatewatch.functions.periods import Period
from spatewatch.operators.grid import areal_means, build_rain_index
from spatewatch.sources.csv_tables import read_series, write_series
from spatewatch.sources.grid_files import (
    build_catalog,
    decode_cells,
    read_grid_files,
    filter_rejected_files,
)
from spatewatch.storage.outputs import OutputFolder

log = logging.getLogger(__name__)

SERIES = "series"
MEANS = "means"
REJECTED_FILES = "rejected_files"


def extract(
    spark: SparkSession,
    grid_path: str,
    regions: DataFrame,
    period: Period,
    output_dir: str,
) -> DataFrame:
    """Extract the rainfall series from a single .nc file or a directory of them."""
    return extract_files(read_grid_files(spark, grid_path), regions, period, output_dir)


def extract_files(
    files: DataFrame, regions: DataFrame, period: Period, output_dir: str
) -> DataFrame:
    """Write the ``series`` CSV and the ``rejected_files`` report, and return the written series.

    ``means`` stores the same series as Parquet, with the cell count for each value. Each task
    decodes its files, matches cells to regions and pre-aggregates them, so only partial
    aggregates are shuffled.
    """
    spark = files.sparkSession
    output = OutputFolder(spark, output_dir)
    index = build_rain_index(regions)
    series = areal_means(index.match(decode_cells(files, period, index.extent)))
    _, rejected_files = run_concurrently(
        spark,
        [
            lambda: write_series(output, SERIES, output.write(MEANS, series)),
            lambda: output.write(
                REJECTED_FILES, filter_rejected_files(build_catalog(files))
            ),
        ],
    )
    if n_rejected := rejected_files.count():
        log.warning(
            "%d files gave no cells; see %s", n_rejected, output.path(REJECTED_FILES)
        )
    return read_extracted_series(spark, output_dir)


def read_extracted_series(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the series from an extraction job's output directory."""
    return read_series(spark, OutputFolder(spark, output_dir).path(SERIES))
