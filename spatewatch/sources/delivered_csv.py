"""Parse records from delivered CSV files, stored one per row with the content in ``file_text``.

Each file has its own header, so columns are resolved by name per file. Parsing runs in the JVM
and needs no shuffle other than repartitioning a small scan across the cores.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.defaults import HOME_REGION
from spatewatch.functions import csv_text
from spatewatch.functions.parsing import decimal, strict_date, with_parsed_columns
from spatewatch.limits import repartition_scan
from spatewatch.sources.csv_folders import CSV_GLOB, list_csv_files

# Mappings from CSV header names to column names for each file type.
RAIN_COLUMNS = {"Date": "obs_date", "Rainfall_mm": "rainfall_mm"}
TRACK_COLUMNS = {
    "SID": "sid",
    "ISO_TIME": "iso_time",
    "LAT": "lat",
    "LON": "lon",
    "WMO_WIND": "wmo_wind",
    "WMO_PRES": "wmo_pres",
    "BASIN": "basin",
}


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file of any name, or the CSV files under a folder, as one row per file.

    Empty files are included, and ``received_at`` is the modification time. The region comes from
    a partition folder such as ``region_id=7`` and defaults to the home region.
    """
    listing = list_csv_files(spark, path, [CSV_GLOB])
    loaded_df = listing.load(spark.read.format("binaryFile")).select(
        listing.relative_name().alias("name"), "content", "modificationTime"
    )
    mtimes = [(listing.folder / name).modified() for name in listing.empty]
    empty_files = spark.createDataFrame(
        pa.table(
            {
                "name": pa.array(listing.empty, pa.string()),
                "at": pa.array(mtimes, pa.int64()),
            }
        )
    )
    full_name = listing.full_name(F.col("name"))
    return loaded_df.union(
        empty_files.select("name", F.lit(b""), F.timestamp_millis("at"))
    ).select(
        F.xxhash64(full_name).alias("file_id"),
        region_id_from_path(full_name).cast("bigint").alias("region_id"),
        F.substring_index("name", "/", -1).alias("file_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
    )


def region_id_from_path(path: Column | str) -> Column:
    """Extract the region ID string from a folder like ``region_id=7``, or use the home region."""
    partition_value = F.regexp_substr(path, F.lit(r"(?<=/region_id=)[^/]*(?=/)"))
    return F.coalesce(partition_value, F.lit(str(HOME_REGION["region_id"])))


def parse_rain_files(files: DataFrame) -> DataFrame:
    """Parse rainfall files into records with a string ``obs_date`` and numeric ``rainfall_mm``."""
    records = _parse_records(_with_header(files, trim=False), RAIN_COLUMNS)
    return records.withColumn("rainfall_mm", decimal("rainfall_mm"))


def rain_file_findings(files: DataFrame) -> DataFrame:
    """Report each rainfall file's data quality issues and whether strict training accepts it."""
    group_keys = ["file_id", "region_id", "file_name", "complete"]
    has_all_columns = csv_text.find_missing_columns(RAIN_COLUMNS, "header") == ""
    lines_df = _with_header(files, trim=False).withColumn("complete", has_all_columns)
    counts_by_date = (
        _parse_records(lines_df, RAIN_COLUMNS, keep_empty_files=True)
        .groupBy(*group_keys, strict_date("obs_date").alias("obs_date"))
        .agg(
            F.count("line").alias("n_lines"),
            F.count(decimal("rainfall_mm")).alias("n_values"),
        )
    )
    has_date = F.col("obs_date").isNotNull()
    n_lines = F.col("n_lines")
    status = (
        F.when(F.col("n_records") == 0, "empty")
        .when(~F.col("complete"), "missing_column")
        .when(F.col("bad_dates") > 0, "bad_date")
        .otherwise("ok")
    )
    return (
        counts_by_date.groupBy(*group_keys)
        .agg(
            F.sum(n_lines).alias("n_records"),
            F.sum(F.when(has_date, 0).otherwise(n_lines)).alias("bad_dates"),
            F.sum(n_lines - F.col("n_values")).alias("bad_values"),
            F.sum(F.when(has_date, n_lines - 1).otherwise(0)).alias("repeated_dates"),
        )
        .withColumn("status", status)
        .drop("complete")
    )


def validate_track_headers(files: DataFrame) -> DataFrame:
    """Report each track file's missing required columns, column count and record count."""
    missing = csv_text.find_missing_columns(TRACK_COLUMNS, "header")
    return _with_header(files, trim=True).select(
        "file_id",
        "file_name",
        (missing == "").alias("accepted"),
        missing.alias("missing_columns"),
        F.array_size("header").alias("n_columns"),
        F.greatest(F.array_size("lines") - 1, F.lit(0))
        .cast("bigint")
        .alias("n_records"),
    )


def parse_track_files(files: DataFrame) -> DataFrame:
    """Parse track files into string columns, skipping files that lack a required column."""
    has_all_columns = csv_text.find_missing_columns(TRACK_COLUMNS, "header") == ""
    lines_df = _with_header(files, trim=True)
    return _parse_records(
        lines_df.withColumn("lines", F.when(has_all_columns, F.col("lines"))),
        TRACK_COLUMNS,
    )


def _with_header(files: DataFrame, trim: bool) -> DataFrame:
    lines_df = (
        repartition_scan(files)
        .withColumn("lines", csv_text.split_lines("file_text"))
        .drop("file_text")
    )
    return lines_df.withColumn("header", csv_text.parse_header(F.get("lines", 0), trim))


def _parse_records(
    lines_df: DataFrame, columns: Mapping[str, str], keep_empty_files: bool = False
) -> DataFrame:
    """Explode files into one row per data ``line``, with the mapped fields and file metadata."""
    metadata_cols = [
        name for name in lines_df.columns if name not in ("lines", "header")
    ]
    explode = F.explode_outer if keep_empty_files else F.explode
    data_lines = F.slice("lines", 2, F.array_size("lines"))
    fields_df = (
        lines_df.withColumn(
            "positions", csv_text.find_column_positions(columns, "header")
        )
        .select(*metadata_cols, "positions", explode(data_lines).alias("line"))
        .withColumn("fields", csv_text.split_raw_fields("line"))
    )
    names = list(columns.values())
    raw_cols = {
        name: F.get("fields", F.col("positions")[i] - 1) for i, name in enumerate(names)
    }
    unquoted_cols = [csv_text.unquoted(F.col(name)).alias(name) for name in names]
    return with_parsed_columns(fields_df, raw_cols).select(
        *metadata_cols, "line", *unquoted_cols
    )
