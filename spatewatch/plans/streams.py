"""Plans that run the streaming jobs by replaying full input tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from spatewatch.defaults import SCORED_PERIOD
from spatewatch.plans.forests import save_forests
from spatewatch.sources.tables import read_table
from spatewatch.storage.scratch import scratch_folder
from spatewatch.streaming.feeds import replay_table
from spatewatch.streaming.grid import ArealMeanStream
from spatewatch.streaming.rainfall import RiskScoringStream, TrailingSumStream
from spatewatch.streaming.risk import AlertStream, MonthlyRiskStream
from spatewatch.streaming.storms import PassageStream, StormRainStream


def stream_areal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update regional means incrementally, deduplicating redelivered cells."""
    regions = read_table(spark, data_dir, "watch_regions")
    stream = ArealMeanStream(spark, scratch_folder(spark, "areal-means"), regions)
    return stream.catch_up(replay_table(spark, data_dir, "rain_cells"))


def stream_flood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update trailing sums incrementally from new, corrected and late-arriving records."""
    stream = TrailingSumStream(spark, scratch_folder(spark, "trailing-sums"))
    return stream.catch_up(replay_table(spark, data_dir, "daily_rain"))


def stream_storm_rain_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily rainfall and storm reading streams by region and date."""
    regions = read_table(spark, data_dir, "watch_regions")
    stream = StormRainStream(spark, scratch_folder(spark, "storm-rain"), regions)
    return stream.catch_up(
        replay_table(spark, data_dir, "daily_rain"),
        replay_table(spark, data_dir, "storm_tracks"),
    )


def stream_storm_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the storm track stream into periods of storm activity per region."""
    regions = read_table(spark, data_dir, "watch_regions")
    stream = PassageStream(spark, scratch_folder(spark, "passages"), regions)
    return stream.catch_up(replay_table(spark, data_dir, "storm_tracks"))


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each alert to the outbox once, on the first prediction that triggers it."""
    stream = AlertStream(spark, scratch_folder(spark, "alerts"))
    return stream.catch_up(replay_table(spark, data_dir, "risk_scores"))


def stream_monthly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's monthly risk aggregates as predictions arrive."""
    stream = MonthlyRiskStream(spark, scratch_folder(spark, "monthly-risk"))
    return stream.catch_up(replay_table(spark, data_dir, "risk_scores"))


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict daily flood and cyclone probabilities for the scored year, rescoring on late data."""
    tracks = read_table(spark, data_dir, "storm_tracks")
    output_dir = scratch_folder(spark, "risk-scoring")
    stream = RiskScoringStream(
        spark, output_dir, SCORED_PERIOD, tracks, *save_forests(spark, data_dir)
    )
    return stream.catch_up(replay_table(spark, data_dir, "daily_rain")).select(
        "region_id", "obs_date", "rain7d", "cyclone_flag", "flood_prob", "cyclone_prob"
    )
