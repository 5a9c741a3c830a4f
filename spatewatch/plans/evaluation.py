"""Queries that sample saved predictions and evaluate them against observed labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.defaults import SCORED_PERIOD
from spatewatch.functions.hazards import HAZARDS
from spatewatch.functions.periods import month_label
from spatewatch.models.calibration import fit_calibration_curves
from spatewatch.operators import metrics, sampling
from spatewatch.operators.reports import unpivot_hazards_with_labels
from spatewatch.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split labelled days 80/20 with exact stratification on the flood label."""
    days = read_table(spark, data_dir, "risk_scores").select(
        "region_id", "obs_date", "flooded"
    )
    return sampling.stratified_split(
        days.filter(F.col("flooded").isNotNull()), "flooded"
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the minority class to balance cyclone and non-cyclone days."""
    scores = read_table(spark, data_dir, "risk_scores")
    days = scores.select("region_id", "obs_date", "issued_at", "cyclone_flag")
    return sampling.oversample_minority(days, "cyclone_flag")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per hazard and class, plus averages and accuracy."""
    return metrics.class_report(_read_labelled_scores(spark, data_dir), ["hazard"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each hazard, per month and overall."""
    period = F.explode(F.array(month_label("obs_date"), F.lit("all")))
    scores = _read_labelled_scores(spark, data_dir).withColumn("period", period)
    return metrics.roc_auc(scores, ["hazard", "period"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each hazard's ROC AUC to within 0.001 in a single pass without sorting."""
    return metrics.approx_roc_auc(_read_labelled_scores(spark, data_dir), ["hazard"])


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction accuracy per region and hazard for the scored year."""
    scores = _read_labelled_scores(spark, data_dir).filter(
        SCORED_PERIOD.holds_date("obs_date")
    )
    return metrics.accuracy(scores, ["region_id", "hazard"])


def alert_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate hits, misses and false alarms at each alert threshold from 5% to 95%."""
    hazard_names = [hazard.name for hazard in HAZARDS]
    return metrics.cutoff_sweep(
        _read_labelled_scores(spark, data_dir), "hazard", hazard_names
    )


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed frequency per hazard, in ten bins."""
    return metrics.reliability_curve(_read_labelled_scores(spark, data_dir), ["hazard"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration curve per hazard, mapping scores to observed frequencies."""
    return fit_calibration_curves(_read_labelled_scores(spark, data_dir))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_hazards_with_labels(
        read_table(spark, data_dir, "risk_scores"), "region_id", "obs_date"
    )
