"""Evaluation metrics for a binary classifier.

Each metric takes scored rows with a 0/1 ``label`` and a finite or null ``probability``, and is
grouped by ``keys``. Unlabelled rows are excluded.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.defaults import DECISION_THRESHOLD
from spatewatch.functions.numbers import indicator
from spatewatch.operators.groups import SkewAwareGroups
from spatewatch.storage.scratch import materialize

CUTOFF_PERCENTS = range(5, 100, 5)
RELIABILITY_BINS = 10


class _ReportEntry(NamedTuple):
    precision: Column
    recall: Column
    f1: Column
    support: Column


def class_report(
    scored: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, their averages, and accuracy.

    Probabilities above ``threshold`` predict 1; a tie or a null probability predicts 0.
    """
    predicted = indicator(F.col("probability") > threshold)
    confusion_counts = (
        scored.filter(F.col("label").isNotNull())
        .groupBy(*keys)
        .agg(
            *[
                F.count_if(condition).alias(f"{name}_{label}")
                for label in (0, 1)
                for name, condition in (
                    ("support", F.col("label") == label),
                    ("called", predicted == label),
                    ("right", (F.col("label") == label) & (predicted == label)),
                )
            ]
        )
    )

    def compute_class_metrics(label: int) -> _ReportEntry:
        support, n_predicted, n_correct = (
            F.col(f"{n}_{label}") for n in ("support", "called", "right")
        )
        f1 = _safe_divide(2 * n_correct, support + n_predicted)
        is_present = support + n_predicted > 0
        return _ReportEntry(
            _safe_divide(n_correct, n_predicted),
            _safe_divide(n_correct, support),
            f1,
            F.when(is_present, support),
        )

    class_metrics = compute_class_metrics(0), compute_class_metrics(1)
    n_rows = F.col("support_0") + F.col("support_1")

    def average_metrics(weight_0: Column, weight_1: Column) -> _ReportEntry:
        metric_pairs = zip(class_metrics[0][:3], class_metrics[1][:3])
        return _ReportEntry(
            *[
                (weight_0 * a + weight_1 * b) / (weight_0 + weight_1)
                for a, b in metric_pairs
            ],
            n_rows,
        )

    null_metric = F.lit(None).cast("double")
    entries = {
        "0": class_metrics[0],
        "1": class_metrics[1],
        "accuracy": _ReportEntry(
            null_metric,
            null_metric,
            (F.col("right_0") + F.col("right_1")) / n_rows,
            n_rows,
        ),
        "macro avg": average_metrics(
            *[indicator(entry.support.isNotNull()) for entry in class_metrics]
        ),
        "weighted avg": average_metrics(F.col("support_0"), F.col("support_1")),
    }
    stack_args = [
        column for name, entry in entries.items() for column in (F.lit(name), *entry)
    ]
    stacked = F.stack(F.lit(len(entries)), *stack_args).alias(
        "entry", *_ReportEntry._fields
    )
    return confusion_counts.select(*keys, stacked).filter(F.col("support").isNotNull())


def accuracy(
    scored: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute accuracy, predicting 1 at or above ``threshold``; null for groups with no labels."""
    predicted = indicator(F.col("probability") >= threshold)
    return (
        scored.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("label").alias("n_labelled"),
            F.count_if(predicted == F.col("label")).alias("n_right"),
        )
        .withColumn("accuracy", F.try_divide("n_right", "n_labelled"))
    )


def filter_evaluable_rows(scored: DataFrame) -> DataFrame:
    """Return the rows that have both a label and a probability."""
    return scored.filter(F.col("label").isNotNull() & F.col("probability").isNotNull())


def roc_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half; null if only one class is present.

    Uses label counts per distinct probability and a cumulative sum of negatives to avoid
    comparing rows pairwise.
    """
    return roc_auc_from_counts(
        materialize(count_labels_by_score(scored, keys), "score-counts"), keys
    )


def count_labels_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct probability."""
    return _count_labels(filter_evaluable_rows(scored), keys)


def roc_auc_from_counts(label_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` from the materialized output of ``count_labels_by_score``."""
    return _compute_auc(SkewAwareGroups.of(label_counts, *keys))


def approx_roc_auc(
    scored: DataFrame, keys: Sequence[str], points: int = 2000
) -> DataFrame:
    """Approximate the ROC AUC in a single pass that shuffles only quantile sketches.

    Each class is summarised by evenly spaced quantiles, and the exact AUC is computed from the
    two summaries. A summary's CDF is within 0.5/points of its class's, plus 0.2/points of sketch
    error, so the AUC error is at most 1.4/points. Intended for low-cardinality keys.
    """
    quantiles = ", ".join(f"{(i + 0.5) / points}D" for i in range(points))
    summaries = (
        filter_evaluable_rows(scored)
        .groupBy(*keys, "label")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                f"percentile_approx(probability, array({quantiles}), {5 * points}) AS summary"
            ),
        )
    )
    # Each quantile represents 1/points of its class, so these counts are scaled up by `points`.
    scaled_counts = (
        summaries.withColumn("probability", F.explode("summary"))
        .groupBy(*keys, "probability")
        .agg(
            F.sum(F.col("n_rows") * F.col("label")).alias("positives"),
            F.sum(F.col("n_rows") * (1 - F.col("label"))).alias("negatives"),
        )
    )
    return _compute_auc(SkewAwareGroups.bounded(scaled_counts, *keys)).withColumns(
        {name: F.expr(f"{name} div {points}") for name in ("positives", "negatives")}
    )


def cutoff_sweep(scored: DataFrame, key: str, key_values: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision and recall at every cutoff for each of ``key_values``.

    Rows are bucketed by the number of cutoffs they exceed, so running sums over a few bucket
    counts evaluate all cutoffs at once.
    """
    n_exceeded = sum(
        indicator(F.col("probability") > percent / 100) for percent in CUTOFF_PERCENTS
    )
    label_counts = _count_labels(
        scored.withColumn("step", n_exceeded), [key], by="step"
    )
    steps = scored.sparkSession.range(0, len(CUTOFF_PERCENTS) + 1, 1, 1).select(
        F.explode(F.lit(list(key_values))).alias(key),
        F.col("id").cast("int").alias("step"),
    )
    step_window = Window.partitionBy(key).orderBy("step")
    above_cutoff = step_window.rowsBetween(1, Window.unboundedFollowing)
    at_or_below_cutoff = step_window.rowsBetween(Window.unboundedPreceding, 0)
    hits = F.col("hits")
    return (
        steps.join(label_counts, [key, "step"], "left")
        .fillna(0)
        .select(
            key,
            F.get(F.lit(list(CUTOFF_PERCENTS)), "step").alias("cut_percent"),
            F.sum("positives").over(above_cutoff).alias("hits"),
            F.sum("negatives").over(above_cutoff).alias("false_alarms"),
            F.sum("positives").over(at_or_below_cutoff).alias("misses"),
            F.sum("negatives").over(at_or_below_cutoff).alias("quiet"),
        )
        .filter(F.col("cut_percent").isNotNull())
        .withColumn("precision", _safe_divide(hits, hits + F.col("false_alarms")))
        .withColumn("recall", _safe_divide(hits, hits + F.col("misses")))
    )


def reliability_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the mean probability with the observed rate in equal-width probability bins."""
    probability = F.col("probability")
    bin_index = sum(
        indicator(probability >= k / RELIABILITY_BINS)
        for k in range(1, RELIABILITY_BINS)
    )
    return (
        filter_evaluable_rows(scored)
        .filter(probability.between(0, 1))
        .groupBy(*keys, bin_index.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(probability).alias("mean_prob"),
            F.avg("label").alias("observed_rate"),
            F.avg((probability - F.col("label")) ** 2).alias("squared_error"),
        )
    )


def _count_labels(
    scored: DataFrame, keys: Sequence[str], by: str = "probability"
) -> DataFrame:
    return scored.groupBy(*keys, by).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def _compute_auc(label_counts: SkewAwareGroups) -> DataFrame:
    cumulative_counts = label_counts.with_running_totals(
        ["probability"], "negatives"
    ).rows
    negatives_below = F.col("running_negatives") - F.col("negatives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_counts.groupBy(*label_counts.keys).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(F.sum(F.col("positives") * negatives_below), n_pairs).alias("auc"),
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
