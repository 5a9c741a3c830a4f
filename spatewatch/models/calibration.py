"""Logistic calibration (Platt scaling) of model scores to observed frequencies."""

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatewatch.concurrency import run_concurrently
from spatewatch.defaults import ALERT_THRESHOLD
from spatewatch.operators.metrics import filter_evaluable_rows
from spatewatch.storage.scratch import materialize


def fit_calibration_curves(
    scored: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Fit a maximum-likelihood logistic curve of ``label`` on ``probability`` for each hazard.

    The fit uses label counts per distinct score. A unique finite solution exists only if the
    score ranges of the two classes overlap; otherwise the coefficients are null.
    """
    counts = materialize(
        filter_evaluable_rows(scored).groupBy("hazard", "probability", "label").count(),
        "score-counts",
    )
    pos_score, neg_score = (
        F.when(F.col("label") == y, F.col("probability")) for y in (1, 0)
    )
    classes_overlap = (F.min(pos_score) < F.max(neg_score)) & (
        F.max(pos_score) > F.min(neg_score)
    )
    hazards = counts.groupBy("hazard").agg(F.sum("count"), classes_overlap).collect()
    jobs = [
        partial(_fit_hazard_curve, counts, name, n_rows)
        for name, n_rows, has_overlap in hazards
        if has_overlap
    ]
    coefs = F.coalesce(
        *run_concurrently(scored.sparkSession, jobs), F.lit(None).cast("array<double>")
    )

    intercept = F.col("intercept")
    slope = F.col("slope")
    neg_margin = (1 - 2 * F.col("label")) * (intercept + slope * F.col("probability"))
    loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    prob_at_threshold = (1 / (1 + F.exp(-(intercept + slope * threshold)))).alias(
        "at_alert_cut"
    )
    return (
        counts.withColumns({"intercept": coefs[0], "slope": coefs[1]})
        .groupBy("hazard", "intercept", "slope")
        .agg(
            F.sum("count").alias("n_rows"),
            (F.sum(loss * F.col("count")) / F.sum("count")).alias("log_loss"),
        )
        .select("hazard", "n_rows", "intercept", "slope", "log_loss", prob_at_threshold)
    )


def _fit_hazard_curve(counts: DataFrame, hazard: str, n_rows: int) -> Column:
    """Fit one hazard and return an [intercept, slope] column that is null for other hazards.

    IRLS converges to full precision where L-BFGS stops early. The weights are normalised to sum
    to 1, because large weights would initialise the solver with extreme probabilities.
    """
    matches_hazard = F.col("hazard") == hazard
    df = counts.filter(matches_hazard).select(
        array_to_vector(F.array("probability")).alias("features"),
        "label",
        (F.col("count") / n_rows).alias("share"),
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="share", maxIter=100
    ).fit(df)
    return F.when(
        matches_hazard, F.lit([model.intercept, float(model.coefficients[0])])
    )
