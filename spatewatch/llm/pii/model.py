"""Gradient-boosted span classifier with calibrated probabilities and a threshold per PII kind."""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spatewatch.defaults import SEED
from spatewatch.limits import max_group_rows
from spatewatch.llm.columns import text_key
from spatewatch.llm.pii.candidates import KINDS, find_candidate_spans
from spatewatch.llm.pii.features import build_feature_vector
from spatewatch.models.store import get_current_version, save_version
from spatewatch.storage.scratch import materialize

# Texts are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 3

# Threshold for a PII kind that never reaches the target precision.
UNREACHABLE_THRESHOLD = math.inf


@dataclass(frozen=True)
class BoostingSettings:
    """GBT hyperparameters and threshold selection settings.

    Each PII kind uses the lowest threshold >= ``min_probability`` that meets ``min_precision``.
    """

    n_trees: int = 12
    depth: int = 7
    learning_rate: float = 0.3
    min_precision: float = 0.95
    min_probability: float = 0.5


@dataclass(frozen=True)
class SpanModel:
    """A fitted GBT classifier with its isotonic calibration model and per-kind thresholds."""

    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel
    thresholds: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpanModel":
        """Load the current model version from ``path``."""
        model_dir, metadata = get_current_version(spark, path)
        thresholds = (
            dict.fromkeys(KINDS, UNREACHABLE_THRESHOLD) | metadata["thresholds"]
        )
        return cls(*PipelineModel.load(model_dir).stages, thresholds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the current version at ``path``."""
        pipeline = PipelineModel([self.trees, self.calibration])
        finite_thresholds = {
            kind: value
            for kind, value in self.thresholds.items()
            if value != UNREACHABLE_THRESHOLD
        }
        save_version(spark, path, pipeline.save, thresholds=finite_thresholds)

    def select(self, candidates: DataFrame) -> DataFrame:
        """Return candidates that pass a strict rule or meet their threshold, with ``probability``."""
        raw_scores = _with_raw_score(
            candidates.withColumn("features", build_feature_vector()), self.trees
        )
        thresholds = F.create_map(
            *(F.lit(item) for pair in self.thresholds.items() for item in pair)
        )
        meets_threshold = F.col("probability") >= thresholds[F.col("kind")]
        # Materialize before filtering; otherwise predicate pushdown would recompute every feature.
        scored = self.calibration.transform(raw_scores).select(
            *candidates.columns, "probability"
        )
        scored = materialize(scored.drop("value", "before", "after"), "scored")
        return scored.filter(F.col("strict") | meets_threshold)


def fit_span_model(
    examples: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> SpanModel:
    """Fit a model on ``text`` and ground-truth ``spans`` (kind, start and end in code points).

    A candidate is positive if it exactly matches a ground-truth span. The classifier is trained on
    two thirds of the distinct texts; the rest are held out for isotonic calibration and threshold
    selection.
    """
    ground_truth = examples.select(
        text_key().alias("key"), F.inline("spans"), F.lit(1.0).alias("label")
    )
    labelled = find_candidate_spans(examples).join(
        ground_truth.distinct(), ["key", "kind", "start", "end"], "left"
    )
    labelled = labelled.select(
        "kind",
        F.coalesce("label", F.lit(0.0)).alias("label"),
        build_feature_vector().alias("features"),
        (F.pmod(F.hash("key"), CALIBRATION_FOLDS) == 0).alias("calibrates"),
        F.xxhash64("key", "generator", "start").alias("ticket"),
    )
    labelled = materialize(labelled, "labelled")
    split_counts = dict(labelled.groupBy("calibrates").count().collect())
    if len(split_counts) < 2:
        raise ValueError(
            "The examples have too few candidate spans to fit and calibrate on"
        )

    # MLlib tree training depends on partitioning and row order, so make both deterministic.
    n_partitions = math.ceil(
        split_counts[False] / max_group_rows(examples.sparkSession)
    )
    training = labelled.filter(~F.col("calibrates"))
    training = (
        training.repartition(n_partitions, "ticket")
        if n_partitions > 1
        else training.coalesce(1)
    )
    gbt_model = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        seed=SEED,
    ).fit(training.sortWithinPartitions("ticket"))

    score_bins = _with_raw_score(labelled.filter("calibrates"), gbt_model).groupBy(
        "kind", "vote"
    )
    score_bins = materialize(
        score_bins.agg(F.avg("label").alias("label"), F.count("*").alias("n")), "votes"
    )
    isotonic = IsotonicRegression(
        featuresCol="vote", weightCol="n", predictionCol="probability"
    )
    calibration = isotonic.fit(score_bins)
    return SpanModel(
        gbt_model,
        calibration,
        _select_thresholds(calibration.transform(score_bins), settings),
    )


def _with_raw_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    """Add the uncalibrated probability, rounded to three decimals to bound the calibration rows."""
    raw_score = F.round(vector_to_array("probability")[1], 3)
    return gbt_model.transform(df).select(*df.columns, raw_score.alias("vote"))


def _select_thresholds(
    score_bins: DataFrame, settings: BoostingSettings
) -> dict[str, float]:
    cumulative_window = Window.partitionBy("kind").orderBy(F.desc("probability"))
    precision = F.sum(F.col("label") * F.col("n")).over(cumulative_window) / F.sum(
        "n"
    ).over(cumulative_window)
    thresholds = (
        score_bins.filter(F.col("probability") >= settings.min_probability)
        .withColumn("precision", precision)
        .filter(F.col("precision") >= settings.min_precision)
        .groupBy("kind")
        .agg(F.min("probability"))
    )
    return dict.fromkeys(KINDS, UNREACHABLE_THRESHOLD) | dict(thresholds.collect())
