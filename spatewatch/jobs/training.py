"""Train the flood and cyclone classifiers from CSV files.

Each job saves its random forest to the model path and its reports to ``reports`` alongside it.
Both labels are derived from the models' own features (a flood day has a high rain7d, a cyclone
day has a wind reading). Because of this target leakage, the reported metrics show how well the
labelling rule was learned, not forecasting skill.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.defaults import TRAINING_PERIOD
from spatewatch.functions.periods import Period
from spatewatch.jobs.rain_input import read_rain
from spatewatch.models.classifiers import (
    Trained,
    fit_cyclone_classifier,
    fit_flood_classifier,
)
from spatewatch.models.forest import CYCLONE_FOREST, FLOOD_FOREST, ForestSpec
from spatewatch.models.store import get_reports_folder
from spatewatch.operators.metrics import class_report, roc_auc
from spatewatch.operators.rainfall import summarize_thresholds
from spatewatch.operators.storms import regional_storm_days, global_storm_days
from spatewatch.sources.csv_tables import read_tracks

log = logging.getLogger(__name__)


def train_flood(
    spark: SparkSession,
    rain_dir: str,
    model_path: str,
    period: Period = TRAINING_PERIOD,
    *,
    strict: bool = False,
    timed: bool = False,
    spec: ForestSpec = FLOOD_FOREST,
) -> DataFrame:
    """Train, evaluate and save the flood classifier, and return all scored examples.

    Rows with an invalid date are reported and dropped. With ``strict``, they fail the job.
    """
    reports = get_reports_folder(spark, model_path)
    rain = read_rain(spark, rain_dir, period, reports, timed=timed, strict=strict)
    trained = fit_flood_classifier(rain, spec)
    thresholds = reports.write("thresholds", summarize_thresholds(trained.examples))
    n_flood_days, n_regions = thresholds.agg(F.sum("flood_days"), F.count("*")).first()
    log.info("%d flood days in %d regions", n_flood_days, n_regions)
    return _save_and_evaluate(spark, trained, model_path)


def train_cyclone(
    spark: SparkSession,
    rain_dir: str,
    tracks_path: str,
    regions: DataFrame,
    model_path: str,
    period: Period = TRAINING_PERIOD,
    *,
    clip_storms: bool = True,
    timed: bool = False,
    spec: ForestSpec = CYCLONE_FOREST,
) -> DataFrame:
    """Train, evaluate and save the cyclone classifier, and return all scored examples.

    A day is labelled as a cyclone day if a storm point falls within the region's track box.
    If ``clip_storms`` is false, storm points count regardless of location.
    """
    tracks = read_tracks(spark, tracks_path)
    if clip_storms:
        storm_days = regional_storm_days(tracks, regions, period)
    else:
        storm_days = global_storm_days(tracks, period)
    reports = get_reports_folder(spark, model_path)
    rain = read_rain(spark, rain_dir, period, reports, timed=timed)
    return _save_and_evaluate(
        spark, fit_cyclone_classifier(rain, storm_days, spec), model_path
    )


def _save_and_evaluate(
    spark: SparkSession, trained: Trained, model_path: str
) -> DataFrame:
    trained.forest.save(spark, model_path)
    scored = trained.scored_examples()
    test_set = scored.filter(F.col("split") == "test").select(
        "split", F.col(trained.forest.spec.label).alias("label"), "probability"
    )
    auc_note = F.when(
        F.col("auc").isNull(), "undefined: the test rows have one label only"
    )
    reports = get_reports_folder(spark, model_path)
    reports.report("class_report", class_report(test_set, ["split"]))
    reports.report("auc", roc_auc(test_set, ["split"]).withColumn("note", auc_note))
    return scored
