"""Queries on the stored rainfall grid."""

from pyspark.sql import DataFrame, SparkSession

from spatewatch.defaults import SCORED_PERIOD
from spatewatch.functions.periods import Period
from spatewatch.operators import grid, heavy_rain, quality
from spatewatch.operators.rainfall import parse_rain_deliveries
from spatewatch.sources.tables import read_table


def grid_region_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the scored year's cells to every region whose rain bounding box contains them."""
    cells = _read_region_cells(spark, data_dir, SCORED_PERIOD)
    return cells.select("region_id", "grid_id", "obs_time", "lat", "lon", "rainfall_mm")


def areal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rainfall per region and time step, the input series for the models."""
    return grid.areal_means(_read_region_cells(spark, data_dir))


def area_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare area-weighted and unweighted regional means to show the effect of weighting."""
    return grid.area_weighted_means(_read_region_cells(spark, data_dir))


def flood_days_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall and flood-risk days per region and month directly from the grid."""
    return grid.monthly_flood_days(_read_region_cells(spark, data_dir))


def cell_flood_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flood threshold for each grid cell."""
    return grid.cell_thresholds(read_table(spark, data_dir, "rain_cells"))


def grid_series_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's delivered rainfall series with the grid for the scored year."""
    rain = parse_rain_deliveries(
        read_table(spark, data_dir, "daily_rain"), SCORED_PERIOD
    )
    return quality.reconcile_with_grid(
        _read_region_cells(spark, data_dir, SCORED_PERIOD), rain
    )


def gap_filled_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored year's series with a row for every day, filling gaps from the grid."""
    rain = parse_rain_deliveries(
        read_table(spark, data_dir, "daily_rain"), SCORED_PERIOD
    )
    return quality.fill_from_grid(
        _read_region_cells(spark, data_dir, SCORED_PERIOD), rain
    )


def approx_grid_rain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of wet-cell rainfall per grid and month."""
    return grid.wet_cell_quantiles(read_table(spark, data_dir, "rain_cells"))


def approx_heavy_rain_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct locations with heavy rain, per month and overall."""
    cells = read_table(spark, data_dir, "rain_cells")
    return heavy_rain.estimate_extent(heavy_rain.filter_heavy_rain_cells(cells))


def heavy_rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heavy-rain cells into systems connected in space and across consecutive days."""
    cells = read_table(spark, data_dir, "rain_cells")
    return heavy_rain.cluster_rain_systems(heavy_rain.filter_heavy_rain_cells(cells))


def _read_region_cells(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    index = grid.build_rain_index(read_table(spark, data_dir, "watch_regions"))
    return grid.match_cells_to_regions(
        read_table(spark, data_dir, "rain_cells"), index, period
    )
