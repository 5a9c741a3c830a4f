"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from spatewatch.defaults import HOME_REGION

SCHEMAS = {
    "watch_regions": """
        region_id bigint, region_name string, lat_min double, lat_max double,
        lon_min double, lon_max double, track_lon_min double, alert_topic string""",
    "grid_files": """
        file_id bigint, file_path string, file_bytes binary, received_at timestamp_ntz""",
    "rain_cells": """
        grid_id bigint, obs_time timestamp_ntz, lat double, lon double, rainfall_mm double,
        received_at timestamp_ntz""",
    "rain_files": """
        file_id bigint, region_id bigint, file_name string, file_text string,
        received_at timestamp_ntz""",
    "daily_rain": """
        region_id bigint, obs_date string, rainfall_mm double, received_at timestamp_ntz""",
    "track_files": """
        file_id bigint, file_name string, file_text string, received_at timestamp_ntz""",
    "storm_tracks": """
        sid string, season string, storm_number string, basin string, storm_name string,
        iso_time string, nature string, lat string, lon string, wmo_wind string,
        wmo_pres string, wmo_agency string, track_type string, dist2land string,
        received_at timestamp_ntz""",
    "risk_scores": """
        region_id bigint, obs_date date, rainfall_mm double, flooded int, cyclone_flag int,
        flood_prob double, cyclone_prob double, issued_at timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``; it may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_with_table_schema(spark, table_path(data_dir, name), name)


def read_with_table_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the schema of the named input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(str(path))


def read_regions(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the watched regions, or return only the home region if ``path`` is None."""
    if path is None:
        return spark.createDataFrame([HOME_REGION], SCHEMAS["watch_regions"])
    return read_with_table_schema(spark, path, "watch_regions")
