"""Queries on the storm archive, including joins with rainfall data."""

from pyspark.sql import DataFrame, SparkSession

from spatewatch.defaults import SCORED_PERIOD, TRAINING_PERIOD
from spatewatch.functions.periods import Period
from spatewatch.operators import (
    analogs,
    climatology,
    features,
    quality,
    rainfall,
    storm_rain,
    storms,
)
from spatewatch.sources.tables import read_table


def tracks_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archive records into typed points, filling missing readings with calm defaults."""
    points = storms.clean_points(read_table(spark, data_dir, "storm_tracks"))
    return points.select(*storms.POINT_COLUMNS, "basin")


def tracks_region_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join storm points to every region whose track bounding box contains them."""
    index = storms.build_track_index(read_table(spark, data_dir, "watch_regions"))
    return index.match(tracks_clean(spark, data_dir)).select(
        "region_id", *storms.POINT_COLUMNS
    )


def storm_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind and pressure extremes per region and storm day."""
    return storms.aggregate_storm_days(
        tracks_region_clip(spark, data_dir), ["region_id"]
    )


def storm_days_anywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global storm days, which scoring treats as cyclone days for every region."""
    return storms.aggregate_storm_days(tracks_clean(spark, data_dir))


def storm_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per storm with its lifetime, peak intensity and track length."""
    return storms.summarize_storms(
        storms.get_points_with_storm_id(read_table(spark, data_dir, "storm_tracks"))
    )


def storm_intensification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each storm's maximum 24-hour wind gain, which same-day features cannot predict."""
    return storms.compute_intensification(
        storms.get_points_with_storm_id(read_table(spark, data_dir, "storm_tracks"))
    )


def storm_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar earlier storms, by track, for each storm in the scored year."""
    points = storms.get_points_with_storm_id(
        read_table(spark, data_dir, "storm_tracks")
    )
    return analogs.storm_analogs(points, SCORED_PERIOD)


def storm_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute storm frequency per region and calendar month over the full archive."""
    index = storms.build_track_index(read_table(spark, data_dir, "watch_regions"))
    points = storms.parse_track_points(read_table(spark, data_dir, "storm_tracks"))
    return climatology.monthly_storm_frequency(points, index)


def cyclone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cyclone training set, labelled by storms in each region's track bounding box."""
    storm_days = _read_regional_storm_days(spark, data_dir, TRAINING_PERIOD)
    examples = features.cyclone_examples(
        _read_rain(spark, data_dir, TRAINING_PERIOD), storm_days
    )
    return examples.drop("min_pressure")


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both models' features from global storm days and only the scored year's rainfall."""
    tracks = read_table(spark, data_dir, "storm_tracks")
    storm_days = storms.global_storm_days(tracks, SCORED_PERIOD)
    model_inputs = features.scoring_features(
        _read_rain(spark, data_dir, SCORED_PERIOD), storm_days
    )
    return model_inputs.drop("min_pressure")


def train_score_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored rows per region whose features differ between training and serving."""
    tracks = read_table(spark, data_dir, "storm_tracks")
    global_days = storms.global_storm_days(tracks, SCORED_PERIOD)
    regional_days = _read_regional_storm_days(spark, data_dir, SCORED_PERIOD)
    return quality.training_serving_skew(
        _read_rain(spark, data_dir), global_days, regional_days, SCORED_PERIOD
    )


def compound_hazard_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often flood days and storm days coincide per region in the training period."""
    series = rainfall.regional_sums(_read_rain(spark, data_dir, TRAINING_PERIOD))
    storm_days = _read_regional_storm_days(spark, data_dir, TRAINING_PERIOD)
    return storm_rain.count_compound_days(
        rainfall.with_flood_labels(series).rows, storm_days
    )


def storm_region_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak wind and total rainfall during each storm's passage through a region."""
    index = storms.build_track_index(read_table(spark, data_dir, "watch_regions"))
    points = storms.get_points_with_storm_id(
        read_table(spark, data_dir, "storm_tracks")
    )
    return storm_rain.regional_impacts(index.match(points), _read_rain(spark, data_dir))


def storm_rain_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily gridded rainfall within 100 km of each storm's track."""
    points = storms.get_points_with_storm_id(
        read_table(spark, data_dir, "storm_tracks")
    )
    return storm_rain.rain_footprints(points, read_table(spark, data_dir, "rain_cells"))


def _read_rain(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    return rainfall.parse_rain_deliveries(
        read_table(spark, data_dir, "daily_rain"), period
    )


def _read_regional_storm_days(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    tracks = read_table(spark, data_dir, "storm_tracks")
    return storms.regional_storm_days(
        tracks, read_table(spark, data_dir, "watch_regions"), period
    )
