"""Forecast models whose labels lie in the future and so cannot leak through the features."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.functions.numbers import indicator
from spatewatch.functions.periods import Period
from spatewatch.operators.boxes import EDGES, BoxIndex, track_boxes
from spatewatch.operators.groups import SkewAwareGroups
from spatewatch.operators.metrics import roc_auc
from spatewatch.operators.rainfall import (
    REGION_DAY_KEY,
    current_rain,
    with_flood_labels,
    with_trailing_sums,
)
from spatewatch.operators.storms import build_track_index
from spatewatch.storage.scratch import materialize

FLOOD_LEAD_DAYS = 3

SEASONAL_FEATURES = ("season_sin", "season_cos")
FLOOD_FORECAST_FEATURES = (
    "log_today",
    "log_lasting",
    "log_week",
    "log_usual",
    "log_spread",
    *SEASONAL_FEATURES,
)
CYCLONE_FORECAST_FEATURES = (
    "cyclone_flag",
    "lateness",
    "approach",
    "log_today",
    *SEASONAL_FEATURES,
)

# A storm counts as nearby within this many degrees of a track box, if reported from this hour on.
APPROACH_DEGREES = 1.0
STILL_ACTIVE_HOUR = 18

# Light regularisation keeps the coefficients finite when a small sample is perfectly separable.
REG_PARAM = 1e-4


@dataclass(frozen=True)
class Forecast:
    """A fitted model and its scored test examples, with ``target`` and ``probability`` columns."""

    model: PipelineModel
    scored: DataFrame

    def skill(self, baseline_col: str) -> DataFrame:
        """Compare the model's AUC with a baseline that uses ``baseline_col`` as the score."""
        scores = self.scored.select(
            F.col("target").alias("label"),
            F.col("probability").alias("model"),
            F.zeroifnull(baseline_col).cast("double").alias(baseline_col),
        )
        unpivoted = scores.unpivot(
            "label", ["model", baseline_col], "predictor", "probability"
        )
        return roc_auc(unpivoted, ["predictor"])


def forecast_floods(
    rain: DataFrame, training: Period, scoring: Period, lead_days: int = FLOOD_LEAD_DAYS
) -> Forecast:
    """Predict whether the day ``lead_days`` ahead is a flood day.

    A region's typical rainfall is computed over an expanding window. Its flood threshold would
    be more informative, but is estimated from future data and so only defines the target.
    """
    series = with_trailing_sums(
        SkewAwareGroups.bounded(current_rain(rain), "region_id")
    )
    region_window = Window.partitionBy("region_id").orderBy(F.unix_date("obs_date"))
    expanding_window = region_window.rowsBetween(Window.unboundedPreceding, 0)
    target_week_overlap = region_window.rowsBetween(min(0, lead_days - 6), 0)
    examples = with_flood_labels(series, training).rows.select(
        *REGION_DAY_KEY,
        "rain7d",
        F.max("flooded")
        .over(region_window.rangeBetween(lead_days, lead_days))
        .alias("target"),
        _log_mm(F.col("rainfall_mm")).alias("log_today"),
        _log_mm(F.sum("rainfall_mm").over(target_week_overlap)).alias("log_lasting"),
        _log_mm(F.col("rain7d")).alias("log_week"),
        _log_mm(F.avg("rain7d").over(expanding_window)).alias("log_usual"),
        _log_mm(F.stddev_pop("rain7d").over(expanding_window)).alias("log_spread"),
        *_seasonal_features(),
    )
    return _fit_forecast(
        examples.dropna(subset="target"),
        FLOOD_FORECAST_FEATURES,
        training,
        scoring,
        lead_days,
    )


def forecast_cyclones(
    rain: DataFrame,
    points: DataFrame,
    regions: DataFrame,
    training: Period,
    scoring: Period,
) -> Forecast:
    """Predict whether a storm point lies in the region's track box on the next day.

    Storm features are today's cyclone flag, the last hour a storm was in the box, and the
    end-of-day proximity of an active storm. Wind and pressure readings are not used.
    """
    points = materialize(
        points.select(
            "sid", "iso_time", "lat", "lon", F.to_date("iso_time").alias("obs_date")
        ),
        "storm-positions",
    )
    points_in_box = build_track_index(regions).match(points).groupBy(*REGION_DAY_KEY)
    storm_days = points_in_box.agg((F.hour(F.max("iso_time")) / 24).alias("lateness"))
    targets = storm_days.selectExpr(
        "region_id", "date_sub(obs_date, 1) AS obs_date", "1 AS target"
    )
    examples = (
        rain.groupBy(*REGION_DAY_KEY)
        .agg(_log_mm(F.max("rainfall_mm")).alias("log_today"))
        .join(storm_days, REGION_DAY_KEY, "left")
        .join(_compute_storm_proximity(points, regions), REGION_DAY_KEY, "left")
        .join(targets, REGION_DAY_KEY, "left")
        .select(
            "*",
            indicator(F.col("lateness").isNotNull()).alias("cyclone_flag"),
            *_seasonal_features(),
        )
        .fillna(0)
    )
    return _fit_forecast(
        examples, CYCLONE_FORECAST_FEATURES, training, scoring, lead_days=1
    )


def _compute_storm_proximity(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute end-of-day storm proximity per region and day, from 1 (in the box) to 0 (distant)."""
    last_positions = (
        points.filter(F.hour("iso_time") >= STILL_ACTIVE_HOUR)
        .dropna(subset=["lat", "lon"])
        .groupBy("sid", "obs_date")
        .agg(F.max(F.struct("iso_time", "lat", "lon")).alias("fix"))
        .select("obs_date", "fix.lat", "fix.lon")
    )
    margins = zip(EDGES, (-APPROACH_DEGREES, APPROACH_DEGREES) * 2)
    buffered_boxes = track_boxes(regions).select(
        "region_id",
        F.struct(*EDGES).alias("box"),
        *[(F.col(edge) + margin).alias(edge) for edge, margin in margins],
    )
    dist = F.expr(
        "greatest(box.south - lat, lat - box.north, box.west - lon, lon - box.east, 0)"
    )
    nearby = BoxIndex.of(buffered_boxes).match(last_positions).groupBy(*REGION_DAY_KEY)
    return nearby.agg(F.max(1 - dist / APPROACH_DEGREES).alias("approach"))


def _fit_forecast(
    examples: DataFrame,
    features: Sequence[str],
    training: Period,
    scoring: Period,
    lead_days: int,
) -> Forecast:
    """Fit on the examples whose target date is in ``training`` and score those in ``scoring``."""
    examples = materialize(examples, "forecast-examples")
    fit_period = Period(training.first, training.last - timedelta(days=lead_days))
    train_df = examples.filter(fit_period.holds_date("obs_date"))
    if train_df.isEmpty():
        raise ValueError(
            f"There are no examples from {fit_period.first} to {fit_period.last} to learn from"
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    classifier = LogisticRegression(
        labelCol="target", family="binomial", regParam=REG_PARAM
    )
    model = Pipeline(stages=[assembler, classifier]).fit(train_df)
    predictions = model.transform(examples.filter(scoring.holds_date("obs_date")))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return Forecast(model, predictions.select(*examples.columns, probability))


def _log_mm(rainfall_mm: Column) -> Column:
    return F.log1p(F.greatest(rainfall_mm, F.lit(0.0)))


def _seasonal_features() -> list[Column]:
    angle = F.dayofyear("obs_date") * (2 * F.pi() / 365.25)
    return [
        F.sin(angle).alias(SEASONAL_FEATURES[0]),
        F.cos(angle).alias(SEASONAL_FEATURES[1]),
    ]
