"""Queries on the regions' daily rainfall series."""

from pyspark.sql import DataFrame, SparkSession

from spatewatch.defaults import SCORED_PERIOD, TRAINING_PERIOD
from spatewatch.functions.periods import Period
from spatewatch.operators import (
    climatology,
    distributions,
    features,
    hindsight,
    quality,
    rainfall,
)
from spatewatch.sources.tables import read_table

POOLED_PERCENTILES = (50, 90, 95, 99)


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each region's series for manual inspection."""
    return rainfall.take_first_days(_read_rain(spark, data_dir))


def flood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flood model's six features for every row with a valid date."""
    return features.flood_features(_read_rain(spark, data_dir))


def flood_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's flood threshold and flood-day count over the training period."""
    series = rainfall.regional_sums(_read_rain(spark, data_dir, TRAINING_PERIOD))
    return rainfall.summarize_thresholds(rainfall.with_flood_labels(series).rows)


def flood_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label days in all years using each region's flood threshold from the training period."""
    series = rainfall.regional_sums(_read_rain(spark, data_dir))
    labelled_days = rainfall.with_flood_labels(series, TRAINING_PERIOD).rows
    return labelled_days.select(
        "region_id", "obs_date", "rain7d", "threshold", "flooded"
    )


def flood_days_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report point-in-time flood-day hits, misses and false alarms for the scored year."""
    return hindsight.flood_days_as_known(
        _read_rain(spark, data_dir), TRAINING_PERIOD, SCORED_PERIOD
    )


def approx_flood_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the percentiles of rain7d, pooled across all regions."""
    series = rainfall.regional_sums(_read_rain(spark, data_dir, TRAINING_PERIOD))
    return distributions.approx_percentiles(series.rows, "rain7d", POOLED_PERCENTILES)


def calendar_day_rain_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum rainfall over calendar-day windows so gaps and corrections do not distort the totals."""
    return rainfall.calendar_day_sums(_read_rain(spark, data_dir))


def monthly_rain_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express the scored year's monthly rainfall as a percentage of the region's monthly normal."""
    rain = _read_rain(spark, data_dir, TRAINING_PERIOD.through(SCORED_PERIOD))
    return rainfall.monthly_anomaly(rain, TRAINING_PERIOD, SCORED_PERIOD)


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's 2-, 5-, 10- and 25-year return levels for daily rainfall."""
    return climatology.estimate_return_levels(_read_rain(spark, data_dir))


def series_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that would distort each region's trailing sums."""
    return quality.audit_series(
        read_table(spark, data_dir, "daily_rain"),
        read_table(spark, data_dir, "watch_regions"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rainfall feature drift between the training period and the scored year."""
    rain_sums = rainfall.regional_sums(_read_rain(spark, data_dir)).rows
    return distributions.compute_feature_drift(
        rain_sums, features.RAIN_FEATURES, TRAINING_PERIOD, SCORED_PERIOD
    )


def _read_rain(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    return rainfall.parse_rain_deliveries(
        read_table(spark, data_dir, "daily_rain"), period
    )
