"""Table maintenance plans: an initial load followed by an incremental update."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.functions.periods import midnight
from spatewatch.jobs.upkeep import RainSeries, RegionalMeans, RiskTables, TrackArchive
from spatewatch.sources.delivered_csv import parse_rain_files
from spatewatch.sources.tables import read_table
from spatewatch.storage.scratch import scratch_folder

# Cutoff dates between the initial load and the incremental updates.
LIVE_TRACKS_SINCE = date(2019, 1, 1)
REFRESH_SINCE = date(2024, 8, 1)


def daily_rain_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the yearly files and return the latest rainfall per region and day."""
    series = RainSeries(spark, scratch_folder(spark, "rain-series"))
    series.merge(read_table(spark, data_dir, "daily_rain"))
    series.merge(parse_rain_files(read_table(spark, data_dir, "rain_files")))
    return series.days.read()


def track_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revisions from the live feed and return the latest version of each storm point."""
    tracks = read_table(spark, data_dir, "storm_tracks")
    is_live = F.col("received_at") >= midnight(LIVE_TRACKS_SINCE)
    archive = TrackArchive(spark, scratch_folder(spark, "track-archive"))
    archive.merge(tracks.filter(~is_live))
    archive.merge(tracks.filter(is_live))
    return archive.points.read()


def areal_mean_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late and corrected cells and return the regional means with their change status."""
    cells = read_table(spark, data_dir, "rain_cells")
    regions = read_table(spark, data_dir, "watch_regions")
    means = RegionalMeans(spark, scratch_folder(spark, "regional-means"), regions)
    means.store(cells.filter(F.col("received_at") < midnight(REFRESH_SINCE)))
    means.refresh(cells, REFRESH_SINCE)
    return means.changes(REFRESH_SINCE)


def monthly_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert predictions from reruns and return the refreshed monthly rollup."""
    predictions = read_table(spark, data_dir, "risk_scores")
    is_incremental = F.col("issued_at") >= midnight(REFRESH_SINCE)
    tables = RiskTables(spark, scratch_folder(spark, "risk-tables"))
    tables.merge(predictions.filter(~is_incremental))
    tables.merge(predictions.filter(is_incremental))
    return tables.monthly.read()
