"""Read and write the CSV tables shared by jobs: rainfall series, storm tracks and predictions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.functions.parsing import decimal, strict_date, strict_time
from spatewatch.sources.csv_folders import read_named_columns
from spatewatch.sources.delivered_csv import (
    RAIN_COLUMNS,
    TRACK_COLUMNS,
    region_id_from_path,
)
from spatewatch.storage.outputs import CSV_DIALECT, OutputFolder

# Mappings from CSV header names to column names; unmapped columns keep their names.
SERIES_COLUMNS = {"region": "region_id", **RAIN_COLUMNS}
PROBABILITY_COLUMNS = {"Flood_Prob": "flood_prob", "Cyclone_Prob": "cyclone_prob"}
DAILY_COLUMNS = {
    **SERIES_COLUMNS,
    **PROBABILITY_COLUMNS,
    "cyclone_flag": "cyclone_flag",
}
MONTHLY_COLUMNS = {
    **DAILY_COLUMNS,
    "Date": "month_start",
    "cyclone_flag": "cyclone_days",
}


def write_series(output: OutputFolder, name: str, series: DataFrame) -> str:
    """Write a rainfall time series. Midnight timestamps are formatted as dates."""
    timestamp = F.regexp_replace(F.col("obs_time").cast("string"), " 00:00:00$", "")
    sorted_df = series.sortWithinPartitions("region_id", "obs_time")
    output_df = sorted_df.select("region_id", timestamp, "rainfall_mm").toDF(
        *SERIES_COLUMNS
    )
    return output.write_csv(name, output_df)


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Read a rainfall time series written by ``write_series``."""
    df = _read_with_strict_schema(
        spark, path, "region bigint, Date string, Rainfall_mm double"
    )
    renamed_df = df.toDF("region_id", "obs_time", "rainfall_mm")
    return renamed_df.withColumn("obs_time", F.col("obs_time").cast("timestamp_ntz"))


def write_yearly_rain(output: OutputFolder, name: str, rain: DataFrame) -> str:
    """Write rainfall partitioned by year and sorted by region and date.

    Only the years present in ``rain`` are overwritten. ``obs_date`` may be a date or a string;
    unparseable dates go to year 0. The source partition ID breaks ties in the sort, so a long
    run of identical rows can span several files.
    """
    year = F.zeroifnull(F.year(F.col("obs_date").try_cast("date"))).alias("year")
    df = rain.select(
        *SERIES_COLUMNS.values(), year, F.spark_partition_id().alias("task")
    )
    sorted_df = df.orderBy("year", "region_id", "obs_date", "rainfall_mm", "task")
    output_df = _format_for_csv(sorted_df.drop("task"), SERIES_COLUMNS)
    return output.write_csv(name, output_df, folder_per="year")


def read_yearly_rain(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_yearly_rain``, including ``year``. Dates must be valid."""
    df = _read_with_strict_schema(
        spark, path, "region bigint, Date date, Rainfall_mm double, year int"
    )
    return df.toDF(*SERIES_COLUMNS.values(), "year")


def read_rain_deliveries(
    spark: SparkSession, path: str, allow_timestamps: bool = False
) -> DataFrame:
    """Read rainfall deliveries with any column layout; raise if there are no rows.

    ``flooded`` holds observed floods for files that have that column. With ``allow_timestamps``,
    Date values that include a time of day, which extraction may write, are truncated to the date.
    """
    records = _read_by_region(spark, path, {**SERIES_COLUMNS, "flooded": "flooded"})
    if records.isEmpty():
        raise ValueError(f"No rainfall file with any rows at {path}")
    parsed = {
        "rainfall_mm": decimal("rainfall_mm"),
        "flooded": decimal("flooded").try_cast("int"),
    }
    if allow_timestamps:
        date_str = F.to_date(strict_time("obs_date")).cast("string")
        parsed["obs_date"] = F.coalesce(date_str, "obs_date")
    return records.withColumns(parsed)


def write_tracks(output: OutputFolder, name: str, tracks: DataFrame) -> str:
    """Write the required columns of the storm archive as unparsed strings."""
    return output.write_csv(
        name, _format_for_csv(tracks.select(*TRACK_COLUMNS.values()), TRACK_COLUMNS)
    )


def read_tracks(
    spark: SparkSession, path: str, required: Sequence[str] = tuple(TRACK_COLUMNS)
) -> DataFrame:
    """Read storm-track files as strings; raise if none exist or one lacks a required column."""
    return read_named_columns(spark, path, TRACK_COLUMNS, required, trim_names=True)


def write_daily_predictions(output: OutputFolder, name: str, daily: DataFrame) -> str:
    """Write daily predictions with all their columns."""
    sorted_df = daily.sortWithinPartitions("region_id", "obs_date")
    return output.write_csv(name, _format_for_csv(sorted_df, DAILY_COLUMNS))


def read_daily_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily prediction columns used by reports."""
    return _read_predictions(spark, path, DAILY_COLUMNS, "int")


def write_monthly_predictions(
    output: OutputFolder, name: str, monthly: DataFrame
) -> str:
    """Write a monthly rollup."""
    sorted_df = monthly.sortWithinPartitions("region_id", "month_start")
    return output.write_csv(name, _format_for_csv(sorted_df, MONTHLY_COLUMNS))


def read_monthly_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a monthly rollup."""
    return _read_predictions(spark, path, MONTHLY_COLUMNS, "bigint")


def _read_predictions(
    spark: SparkSession, path: str, columns: Mapping[str, str], flag_type: str
) -> DataFrame:
    records = _read_by_region(spark, path, columns, ["Date", *PROBABILITY_COLUMNS])
    date_col = columns["Date"]
    flag_col = columns["cyclone_flag"]
    return records.select(
        "region_id",
        strict_date(date_col).alias(date_col),
        *[
            decimal(name).alias(name)
            for name in ("rainfall_mm", *PROBABILITY_COLUMNS.values())
        ],
        F.col(flag_col).try_cast(flag_type).alias(flag_col),
    )


def _read_with_strict_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, failing if a header or value does not match the schema."""
    options = {**CSV_DIALECT, "enforceSchema": "false", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def _read_by_region(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    required: Sequence[str] = (),
) -> DataFrame:
    """Read columns by name and cast ``region_id`` to bigint.

    A row with a valid date but no valid region raises an error. Files without a region column
    use their partition folder, such as ``region_id=7``, or default to the home region.
    """
    fallbacks = {"region": region_id_from_path("file_name")}
    records = read_named_columns(spark, path, columns, required, fallbacks)
    has_date = F.col(columns["Date"]).try_cast("date").isNotNull()
    error_msg = F.format_string(
        "Region '%s' in %s is not a whole number", "region_id", "file_name"
    )
    parsed_id = F.col("region_id").try_cast("bigint")
    region_id = F.coalesce(parsed_id, F.when(has_date, F.raise_error(error_msg)))
    return records.withColumn("region_id", region_id)


def _format_for_csv(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Rename columns to their CSV headers and escape line breaks to keep one record per line."""
    headers = {name: header for header, name in columns.items()}

    def format_column(name: str, dtype: str) -> Column:
        value = (
            F.regexp_replace(name, r"[\r\n]", r"\\n")
            if dtype == "string"
            else F.col(name)
        )
        return value.alias(headers.get(name, name))

    return df.select(*[format_column(name, dtype) for name, dtype in df.dtypes])
