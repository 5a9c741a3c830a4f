"""File validation, ingestion and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.defaults import SCORED_PERIOD
from spatewatch.jobs import ingestion
from spatewatch.jobs.extraction import extract_files
from spatewatch.limits import repartition_scan
from spatewatch.operators.rainfall import parse_rain_deliveries
from spatewatch.sources import csv_tables, delivered_csv, grid_files
from spatewatch.sources.tables import read_table
from spatewatch.storage.outputs import OutputFolder
from spatewatch.storage.scratch import scratch_folder


def extract_daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each region's mean rainfall for the scored year from NetCDF files via CSV."""
    files = _load_grid_files(spark, data_dir)
    regions = read_table(spark, data_dir, "watch_regions")
    return extract_files(
        files, regions, SCORED_PERIOD, scratch_folder(spark, "extraction")
    )


def grid_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each grid file's read status, variable name and coverage."""
    return grid_files.build_catalog(_load_grid_files(spark, data_dir)).drop(
        "file_path", "reason"
    )


def grid_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all cells from the readable grid files, partitioned by year."""
    files = _load_grid_files(spark, data_dir)
    return ingestion.ingest_grid_files(files, scratch_folder(spark, "grid"))


def rain_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest yearly rainfall files with varying layouts into a single typed table."""
    files = read_table(spark, data_dir, "rain_files")
    return ingestion.ingest_rain_files(files, scratch_folder(spark, "rain"))


def rain_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rainfall file's validation errors and whether strict training would accept it."""
    validation_results = ingestion.validate_rain_files(
        read_table(spark, data_dir, "rain_files")
    )
    return validation_results.select(
        "file_id",
        "region_id",
        "status",
        "n_records",
        "bad_dates",
        "bad_values",
        "repeated_dates",
    )


def track_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest points from all track files that have the required columns."""
    files = read_table(spark, data_dir, "track_files")
    return ingestion.ingest_track_files(files, scratch_folder(spark, "tracks"))


def track_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each track file."""
    return delivered_csv.validate_track_headers(
        read_table(spark, data_dir, "track_files")
    ).drop("file_name")


def rain_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rainfall as yearly CSV files, read them back and summarise by region and year."""
    rain = parse_rain_deliveries(read_table(spark, data_dir, "daily_rain"))
    output = OutputFolder(spark, scratch_folder(spark, "export"))
    path = csv_tables.write_yearly_rain(output, "rain", rain)
    exported_rain = csv_tables.read_yearly_rain(spark, path)
    return exported_rain.groupBy("region_id", "year").agg(
        F.count("*").alias("n_rows"),
        F.count("rainfall_mm").alias("n_values"),
        F.sum("rainfall_mm").alias("total_mm"),
        F.max("rainfall_mm").alias("max_mm"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def _load_grid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(read_table(spark, data_dir, "grid_files"))
