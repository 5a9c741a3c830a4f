"""Test metrics against hand-computed cases and approximations against exact results."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from spatewatch.defaults import SCORED_PERIOD, TRAINING_PERIOD
from spatewatch.models.calibration import fit_calibration_curves
from spatewatch.operators import metrics
from spatewatch.operators.distributions import compute_feature_drift
from spatewatch.plans import evaluation, grid, rainfall
from tests.support import auc, make_df, run_sql, run_plan_sql, collect_sorted_tuples

SCORED_SCHEMA = "hazard string, label int, probability double"


def scored(spark, negatives, positives):
    rows = [("flood", 0, p) for p in negatives] + [("flood", 1, p) for p in positives]
    return make_df(spark, [*rows, ("flood", None, 0.9)], SCORED_SCHEMA)


def test_classification_report_with_no_positive_predictions(spark):
    report = metrics.class_report(scored(spark, [0.1, 0.5, None], [0.5]), ["hazard"])
    assert {row[1]: row[2:] for row in collect_sorted_tuples(report)} == {
        "0": (0.75, 1, approx(6 / 7), 3),
        "1": (0, 0, 0, 1),
        "accuracy": (None, None, 0.75, 4),
        "macro avg": (0.375, 0.5, approx(3 / 7), 4),
        "weighted avg": (0.5625, 0.75, approx(9 / 14), 4),
    }


def test_classification_report_excludes_absent_class_from_rows_and_averages(spark):
    report = metrics.class_report(scored(spark, [0.1, 0.2], []), ["hazard"])
    assert collect_sorted_tuples(report, "entry", "f1") == [
        (entry, 1) for entry in ("0", "accuracy", "macro avg", "weighted avg")
    ]


def test_accuracy_uses_inclusive_threshold_and_is_null_without_labels(spark):
    assert metrics.accuracy(scored(spark, [None], [0.5, 0.49]), []).first() == (
        4,
        3,
        2,
        2 / 3,
    )
    assert metrics.accuracy(scored(spark, [], []), []).first() == (1, 0, 0, None)


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    scored_df = scored(spark, [0.1, 0.5, 0.7], [0.5, 0.71, 0.9, None])
    assert metrics.roc_auc(scored_df, ["hazard"]).first() == (
        "flood",
        3,
        3,
        approx(5 / 6),
    )
    for auc_fn in (metrics.roc_auc, metrics.approx_roc_auc):
        assert auc_fn(scored(spark, [0.1], []), ["hazard"]).first() == (
            "flood",
            0,
            1,
            None,
        )


def test_approx_auc_is_accurate_for_scores_skewed_toward_zero(spark):
    label = (F.col("id") % 97 == 0).cast("int")
    score = F.pow(F.rand(1) * 0.8 + label * 0.2, 60)
    df = spark.range(60_000).select(F.lit(1).alias("key"), label.alias("label"), score)
    df = df.toDF("key", "label", "probability")
    arrow_table = df.toArrow()
    actual = metrics.approx_roc_auc(df, ["key"]).first()
    assert (actual.positives, actual.negatives) == (619, 59_381)
    assert actual.auc == approx(
        auc(arrow_table["label"], arrow_table["probability"]), abs=0.0007
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    exact = [
        row
        for row in run_plan_sql(data_dir, "roc_auc").to_pylist()
        if row["period"] == "all"
    ]
    assert collect_sorted_tuples(evaluation.approx_roc_auc(spark, data_dir)) == sorted(
        (
            row["hazard"],
            row["positives"],
            row["negatives"],
            approx(row["auc"], abs=0.001),
        )
        for row in exact
    )


def assert_near_quantile(estimate, values, quantile, tolerance):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - tolerance) * len(values) - 1


def test_approx_flood_thresholds_are_null_for_empty_input(spark, empty_dir):
    actual = collect_sorted_tuples(rainfall.approx_flood_thresholds(spark, empty_dir))
    assert actual == [(percentile, 0, None) for percentile in (50, 90, 95, 99)]


def test_approx_grid_rain_quantiles_are_within_rank_tolerance(spark, data_dir):
    wet_cells_sql = """
        SELECT grid_id, date_trunc('month', obs_time)::DATE AS month, list(rainfall_mm) AS amounts
        FROM rain_cells WHERE isfinite(rainfall_mm) AND rainfall_mm > 0
        GROUP BY ALL ORDER BY 1, 2"""
    actual = collect_sorted_tuples(grid.approx_grid_rain_quantiles(spark, data_dir))
    for row, exact in zip(
        actual, run_sql(data_dir, wet_cells_sql).to_pylist(), strict=True
    ):
        amounts = exact["amounts"]
        assert (*row[:3], row[6]) == (
            exact["grid_id"],
            exact["month"],
            len(amounts),
            max(amounts),
        )
        for estimate, quantile in zip(row[3:6], (0.5, 0.9, 0.99)):
            assert_near_quantile(estimate, amounts, quantile, 0.005)


def test_approx_heavy_rain_extent_is_close_to_exact_distinct_count(spark, data_dir):
    exact_counts_sql = """
        SELECT coalesce(month, 'all') AS period, count(*) AS n, count(DISTINCT (lat, lon)) AS places
        FROM (SELECT *, strftime(obs_time, '%Y-%m') AS month FROM rain_cells)
        WHERE isfinite(rainfall_mm) AND rainfall_mm >= 30 GROUP BY ROLLUP (month) ORDER BY 1"""
    assert collect_sorted_tuples(grid.approx_heavy_rain_extent(spark, data_dir)) == [
        (row["period"], row["n"], approx(row["places"], rel=0.05))
        for row in run_sql(data_dir, exact_counts_sql).to_pylist()
    ]


def test_drift_is_exact_when_max_cdf_gap_is_inside_one_histogram_bin(spark):
    rng = np.random.default_rng(6)
    samplers = {
        "crowded": lambda shift: 1000 + rng.normal(shift, 1, 400) / 1000,
        "signed": lambda shift: rng.normal(shift, 1, 400),
        "tied": lambda shift: rng.poisson(1 + shift, 400).astype(float),
    }
    train, score = (
        np.column_stack([draw(s) for draw in samplers.values()]) for s in (0, 0.3)
    )
    rows = [(date(2023, 1, 1), *row) for row in train] + [
        (date(2024, 1, 1), *row) for row in score
    ]
    df = make_df(
        spark, rows, "obs_date date, crowded double, signed double, tied double"
    )
    drift_df = compute_feature_drift(df, list(samplers), TRAINING_PERIOD, SCORED_PERIOD)

    def ks_distance(a, b):
        return max(abs((a <= x).mean() - (b <= x).mean()) for x in [*a, *b])

    expected = dict(zip(samplers, map(ks_distance, train.T, score.T)))
    assert dict(collect_sorted_tuples(drift_df, "feature", "distance")) == approx(
        expected
    )


def fit_logistic_newton(labels, scores):
    x = np.column_stack([np.ones(len(scores)), scores])
    weights = np.zeros(2)
    for _ in range(60):
        p = (1 + np.tanh(x @ weights / 2)) / 2
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (labels - p))
    log_loss = np.logaddexp(0, (1 - 2 * labels) * (x @ weights)).mean()
    return (*weights, log_loss, 1 / (1 + np.exp(-weights @ [1, 0.7])))


def test_calibration_matches_maximum_likelihood_estimate(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(evaluation.score_calibration(spark, data_dir))
    }
    for hazard, label in (("flood", "flooded"), ("cyclone", "cyclone_flag")):
        scores_sql = f"SELECT {label}, {hazard}_prob FROM risk_scores WHERE isfinite({hazard}_prob)"
        labels, scores = map(
            np.asarray, run_sql(data_dir, scores_sql).drop_null().columns
        )
        assert actual[hazard] == approx(
            (len(labels), *fit_logistic_newton(labels, scores)), rel=1e-9
        )


def test_calibration_converges_for_nearly_separable_classes(spark):
    negatives = [0.0] * 5000 + [0.3, 0.501]
    positives = [0.499, 0.8] + [1.0] * 300
    labels = np.repeat([0, 1], [len(negatives), len(positives)])
    actual = fit_calibration_curves(scored(spark, negatives, positives)).first()
    assert actual[2:] == approx(
        fit_logistic_newton(labels, negatives + positives), rel=1e-8
    )


@pytest.mark.parametrize(
    ("negatives", "positives"),
    [([0.1, 0.2], []), ([0.1, 0.5], [0.5, 0.9]), ([0.9], [0.1])],
)
def test_calibration_is_null_without_finite_mle(spark, negatives, positives):
    actual = fit_calibration_curves(scored(spark, negatives, positives)).first()
    assert actual == ("flood", len(negatives + positives), None, None, None, None)
