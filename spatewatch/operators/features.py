"""Training and scoring feature tables for the flood and cyclone classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatewatch.operators.groups import SkewAwareGroups
from spatewatch.operators.rainfall import (
    SUM_COLUMNS,
    regional_sums,
    with_flood_labels,
    with_season,
    with_trailing_sums,
)
from spatewatch.operators.storms import with_storm_readings

# Input columns for each model, in feature vector order.
RAIN_FEATURES = ("rainfall_mm", *SUM_COLUMNS)
FLOOD_FEATURES = (*RAIN_FEATURES, "doy", "month")
CYCLONE_FEATURES = (*RAIN_FEATURES, "wind", "pressure")

# Cyclone features using the daily minimum pressure instead of the maximum.
LOW_PRESSURE_FEATURES = (*RAIN_FEATURES, "wind", "min_pressure")


def flood_features(rain: DataFrame) -> DataFrame:
    """Add trailing sums and seasonal features to each rainfall row."""
    return with_season(regional_sums(rain).rows)


def flood_examples(rain: DataFrame) -> DataFrame:
    """Build flood features with each region's ``threshold`` and the ``flooded`` label."""
    return _with_flood_columns(regional_sums(rain))


def cyclone_examples(rain: DataFrame, storm_days: DataFrame) -> DataFrame:
    """Add trailing sums, daily storm readings and the ``cyclone_flag`` label to rainfall rows.

    Storms are joined while the rows are still narrow. The result is partitioned by region with
    bounded partition sizes, so the train/test split can count duplicates without another shuffle.
    """
    rain = rain.drop("received_at")
    examples = _sums_with_storms(rain, storm_days).rows
    return examples.select(
        *dict.fromkeys([*rain.columns, *SUM_COLUMNS, *examples.columns])
    )


def build_flood_and_cyclone_examples(
    rain: DataFrame, storm_days: DataFrame
) -> tuple[DataFrame, list[str], list[str]]:
    """Build both example sets in one pass and return (examples, flood columns, cyclone columns)."""
    rain = rain.drop("received_at")
    series = _sums_with_storms(rain, storm_days)
    examples = _with_flood_columns(series)
    shared_columns = [*rain.columns, *SUM_COLUMNS]
    cyclone_columns = list(dict.fromkeys([*shared_columns, *series.rows.columns]))
    return (
        examples,
        [*shared_columns, *examples.drop(*cyclone_columns).columns],
        cyclone_columns,
    )


def scoring_features(
    rain: DataFrame, storm_days: DataFrame, time: str = "obs_date"
) -> DataFrame:
    """Build features for both models. ``time`` is the date or timestamp column to order by."""
    return with_storm_readings(
        with_season(trailing_sums_for_scoring(rain, time)), storm_days
    )


def trailing_sums_for_scoring(rain: DataFrame, time: str = "obs_date") -> DataFrame:
    """Compute trailing sums with a single shuffle.

    The same shuffle distributes the rows across all tasks for random forest scoring.
    """
    series = SkewAwareGroups.of(rain.drop("received_at"), "region_id").gathered(
        all_tasks=True
    )
    return with_trailing_sums(series, time).rows.withColumn("obs_date", F.to_date(time))


def _with_flood_columns(series: SkewAwareGroups) -> DataFrame:
    return with_season(with_flood_labels(series).rows).fillna({"flooded": 0})


def _sums_with_storms(rain: DataFrame, storm_days: DataFrame) -> SkewAwareGroups:
    series = SkewAwareGroups.of(rain, "region_id").map(
        lambda df: with_storm_readings(df, storm_days)
    )
    return with_trailing_sums(series.gathered())
