"""Backtesting and cross-validation of forests on held-out years."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product
from threading import Lock

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.concurrency import run_concurrently
from spatewatch.defaults import FLOOD_QUANTILE
from spatewatch.models.classifiers import balanced_examples, require_both_labels
from spatewatch.models.forest import FLOOD_FOREST, Forest, ForestSpec, fit_sample
from spatewatch.operators.metrics import (
    roc_auc_from_counts,
    class_report,
    roc_auc,
    count_labels_by_score,
)
from spatewatch.operators.rainfall import flood_label, regional_sums, with_season
from spatewatch.storage.scratch import materialize

HYPERPARAMETER_COLUMNS = ("depth", "trees", "balanced")
TRIAL_KEY = (*HYPERPARAMETER_COLUMNS, "fold")


class TrainingSet:
    """Training examples shared by candidate models. Each sample is computed once and cached."""

    def __init__(self, examples: DataFrame) -> None:
        self._examples = examples
        self._samples: dict[tuple[ForestSpec, bool], DataFrame] = {}
        self._drawing = Lock()

    def sample(self, spec: ForestSpec, balanced: bool) -> DataFrame:
        """Return the training sample, which is independent of tree depth and tree count."""
        key = replace(spec, depth=0, trees=0), balanced
        with self._drawing:
            if key not in self._samples:
                df = (
                    balanced_examples(self._examples, spec)
                    if balanced
                    else self._examples
                )
                self._samples[key] = materialize(fit_sample(df, spec), "fit-sample")
            return self._samples[key]


def backtest_floods(
    rain: DataFrame, test_years: Sequence[int], spec: ForestSpec = FLOOD_FOREST
) -> DataFrame:
    """Score each test year using thresholds and a forest fitted on the preceding years.

    A region with no earlier ``rain7d`` has no threshold and is excluded from that year.
    """
    year = F.year("obs_date")
    series = regional_sums(rain)
    for test_year in test_years:
        prior_rain7d = F.when(year < test_year, F.col("rain7d"))
        series = series.with_percentile(
            f"threshold_{test_year}", prior_rain7d, FLOOD_QUANTILE
        )
    daily_df = materialize(with_season(series.rows), "backtest-days")

    def score_year(test_year: int) -> DataFrame:
        labelled = daily_df.select(
            F.lit(test_year).alias("test_year"),
            "region_id",
            "obs_date",
            *spec.features,
            flood_label(f"threshold_{test_year}").alias(spec.label),
        ).dropna(subset=spec.label)
        test_df = labelled.filter(year == test_year)
        if test_df.isEmpty():
            return test_df.withColumn("probability", F.lit(None).cast("double"))
        forest = Forest.fit(labelled.filter(year < test_year), spec)
        return materialize(forest.score(test_df), "tested-year")

    results = run_concurrently(
        rain.sparkSession, [partial(score_year, y) for y in test_years]
    )
    return reduce(DataFrame.unionByName, results)


def backtest_report(
    scored: DataFrame, label_col: str = FLOOD_FOREST.label
) -> DataFrame:
    """Compute AUC and flood-class precision and recall for each test year."""
    scored = scored.withColumnRenamed(label_col, "label")
    flood_metrics = class_report(scored, ["test_year"]).filter(F.col("entry") == "1")
    return roc_auc(scored, ["test_year"]).join(
        flood_metrics.select("test_year", "precision", "recall"), "test_year", "left"
    )


def cross_validate(
    examples: DataFrame,
    spec: ForestSpec,
    depths: Sequence[int] = (5, 10),
    tree_counts: Sequence[int] = (50, 150, 300),
    n_folds: int = 3,
) -> DataFrame:
    """Run a grid search over depth, tree count and class balancing.

    Returns one row per combination, with its cross-validated AUC and its rank in ``place``.
    Folds are grouped by year so that days from the same storm do not leak between the training
    and validation sets. Ties are broken in favour of the smaller model.
    """
    spark = examples.sparkSession
    require_both_labels(examples, spec.label)
    year = F.year("obs_date")
    years = sorted(row[0] for row in examples.select(year).distinct().collect())
    if len(years) < 2:
        raise ValueError(
            "Cross-validation over years needs examples from at least two years"
        )
    folds = [years[offset::n_folds] for offset in range(min(n_folds, len(years)))]
    param_grid = dict.fromkeys(product(depths, tree_counts, (False, True)))

    def fit(train_set: TrainingSet, depth: int, trees: int, balanced: bool) -> Forest:
        return fit_candidate(
            train_set, replace(spec, depth=depth, trees=trees), balanced
        )

    def run_trial(
        fold: int, train_set: TrainingSet, params: tuple[int, int, bool]
    ) -> DataFrame:
        scored = fit(train_set, *params).score(examples.filter(year.isin(folds[fold])))
        counts = count_labels_by_score(
            scored.select(F.col(spec.label).alias("label"), "probability"), []
        )
        trial_key_cols = dict(zip(TRIAL_KEY, map(F.lit, (*params, fold))))
        return materialize(counts.withColumns(trial_key_cols), "fold-scores")

    train_sets = [
        TrainingSet(examples.filter(~year.isin(held_out))) for held_out in folds
    ]
    trials = product(param_grid, enumerate(train_sets))
    results = run_concurrently(
        spark, [partial(run_trial, *fold, params) for params, fold in trials]
    )
    rank_window = Window.orderBy(
        F.desc(F.round("mean_auc", 9)), "trees", "depth", "balanced"
    )
    return (
        roc_auc_from_counts(reduce(DataFrame.unionByName, results), TRIAL_KEY)
        .groupBy(*HYPERPARAMETER_COLUMNS)
        .agg(
            F.count("auc").cast("int").alias("n_folds"),
            F.avg("auc").alias("mean_auc"),
            F.min("auc").alias("worst_auc"),
        )
        .withColumn("place", F.row_number().over(rank_window))
    )


def fit_candidate(
    examples: DataFrame | TrainingSet, spec: ForestSpec, balanced: bool
) -> Forest:
    """Fit a forest, optionally balancing the classes first."""
    train_set = examples if isinstance(examples, TrainingSet) else TrainingSet(examples)
    return Forest.of_sample(train_set.sample(spec, balanced), spec)
