"""Distribution statistics computed across all regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.functions.numbers import indicator, log_bin
from spatewatch.functions.periods import Period
from spatewatch.limits import broadcast_if_small
from spatewatch.operators.groups import SkewAwareGroups
from spatewatch.storage.scratch import materialize

SAMPLES = ("train", "score")


def approx_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return one row per percentile of the non-null values, with rank error at most 1/accuracy."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = df.agg(
        F.count(column).alias("n_values"),
        F.percentile_approx(column, quantiles, accuracy).alias("found"),
    )
    exploded = summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "percentile")
    )
    return exploded.select(
        "percentile", "n_values", F.get("found", "at").alias("threshold")
    )


def compute_feature_drift(
    df: DataFrame, features: Sequence[str], train: Period, score: Period
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between two periods for each feature.

    A fine-grained histogram identifies the few bins that could contain the maximum CDF
    difference. Only values in those bins are sorted; every other bin is treated as one value.
    """
    in_train = train.holds_date("obs_date")
    in_score = score.holds_date("obs_date")
    samples = df.filter(in_train | in_score).select(
        indicator(in_train).alias("train"),
        indicator(in_score).alias("score"),
        *features,
    )
    values = (
        materialize(samples, "drift-samples")
        .unpivot(list(SAMPLES), list(features), "feature", "value")
        .dropna(subset="value")
        .withColumn("step", log_bin("value"))
    )
    counts = [F.sum(sample).alias(sample) for sample in SAMPLES]
    sums = [
        F.sum(F.col("value") * F.col(sample)).alias(f"{sample}_sum")
        for sample in SAMPLES
    ]
    histogram = values.groupBy("feature", "step").agg(
        F.max("value").alias("value"), *counts, *sums
    )
    bins = materialize(_flag_candidate_bins(histogram), "drift-steps")

    candidate_bins = bins.filter(F.col("contends")).select("feature", "step")
    candidate_bins = broadcast_if_small(candidate_bins, candidate_bins.count())
    value_counts = (
        values.join(candidate_bins, ["feature", "step"])
        .groupBy("feature", "value")
        .agg(*counts)
    )
    bin_counts = bins.filter(~F.col("contends")).select(*value_counts.columns)
    by_feature = SkewAwareGroups.of(
        materialize(value_counts.union(bin_counts), "drift-values"), "feature"
    )
    distances = (
        by_feature.with_running_totals(["value"], *SAMPLES)
        .rows.groupBy("feature")
        .agg(F.max(F.abs(_cdf_difference())).alias("distance"))
    )
    sample_stats = bins.groupBy("feature").agg(
        *[F.sum(sample).alias(f"n_{sample}") for sample in SAMPLES],
        *[
            F.try_divide(F.sum(f"{s}_sum"), F.sum(s)).alias(f"{s}_mean")
            for s in SAMPLES
        ],
    )
    all_features = df.sparkSession.range(1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    drift = all_features.join(sample_stats, "feature", "left").join(
        distances, "feature", "left"
    )
    return drift.fillna({"n_train": 0, "n_score": 0})


def _sample_fraction(count_column: str, sample: str) -> Column:
    return F.try_divide(count_column, f"total_{sample}")


def _cdf_difference() -> Column:
    """Return the empirical training CDF minus the scoring CDF, including the current row."""
    return _sample_fraction("running_train", "train") - _sample_fraction(
        "running_score", "score"
    )


def _flag_candidate_bins(histogram: DataFrame) -> DataFrame:
    """Flag bins in which the CDF difference could exceed the maximum at any bin boundary."""
    cumulative = (
        SkewAwareGroups.bounded(histogram, "feature")
        .with_running_totals(["step"], *SAMPLES)
        .rows
    )
    max_boundary_diff = F.max(F.abs(_cdf_difference())).over(
        Window.partitionBy("feature")
    )
    upper_bound = F.greatest(
        _cdf_difference() + _sample_fraction("score", "score"),
        _sample_fraction("train", "train") - _cdf_difference(),
    )
    return cumulative.withColumn(
        "contends", F.coalesce(upper_bound >= max_boundary_diff, F.lit(False))
    )
