"""A toxicity classifier regularised to reduce identity-term bias.

Some groups appear mostly in abusive training examples, so a naive classifier learns to flag the
mention itself. To counter this, identity terms in the labelled sentences are swapped, and each
logit difference d adds 2 log cosh(d / 2) to the loss (counterfactual logit pairing; Garg et al.,
2019). This equals the logistic loss of the pair's feature difference taken once with each label,
so MLlib's distributed logistic regression jointly minimises the label loss and the penalty.

Features are binary indicators of word stems, so an insult has the same weight in a long text as
in a short one. They are scaled by their naive Bayes log ratio (Wang and Manning, 2012).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.limits import broadcast_if_small, get_parallelism, max_group_rows
from spatewatch.llm.batches import SLICE_BYTES, slice_by_size, make_text_udf
from spatewatch.llm.columns import to_utf8_bytes
from spatewatch.llm.identity_terms import IDENTITY_TERMS, generate_counterfactuals
from spatewatch.llm.stems import feature_columns, extract_stem_features
from spatewatch.llm.weight_tables import load_weights, save_weights
from spatewatch.storage.scratch import materialize

DECISION_THRESHOLD = 0.5

# Constant feature that replaces the intercept, which must not apply to counterfactual pairs.
# The value is large so that regularisation barely affects its coefficient.
BIAS_FEATURE = 100.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    ``max_labels`` caps the number of labelled ids used for training, sampled by a hash of the id.
    ``pairing_weight`` is the total weight of the counterfactual pairs relative to the labelled
    examples. ``penalty`` is the elastic-net strength relative to the summed loss.
    """

    max_labels: int = 100_000
    n_features: int = 4096
    pairing_weight: float = 5.0
    penalty: float = 2.0
    max_iterations: int = 60
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is the bias plus the weights of the features present in a text."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load the current model version from ``path``."""
        features, weights, details = load_weights(spark, path)
        return cls(details["bias"], features, weights[:, 0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the current version at ``path``."""
        save_weights(spark, path, self.features, self.weights[:, None], bias=self.bias)

    def score(self, texts: list[bytes]) -> pa.Array:
        indices = feature_columns(texts, self.features)
        weights = self.weights[indices.values.to_numpy()]
        logits = self.bias + np.bincount(
            indices.value_parent_indices(), weights, len(texts)
        )
        return pa.array(0.5 + 0.5 * np.tanh(logits / 2))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null ids and labels are ignored, and an id with conflicting labels counts as toxic. If either
    class is missing, the model predicts the toxic base rate, smoothed towards clean, for all texts.
    """
    examples = _join_labelled_texts(docs, labels, settings.max_labels)
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_toxic in (0, n_examples):
        odds = (n_toxic + 0.5) / (n_examples - n_toxic + 1)
        return ToxicityModel(math.log(odds), np.zeros(0, np.int64), np.zeros(0))

    features, scales = _select_top_features(
        examples, n_toxic, n_examples - n_toxic, settings.n_features
    )
    indices_udf = make_text_udf(
        partial(feature_columns, vocabulary=features), "array<int>"
    )
    labelled = examples.select(
        F.array_append(indices_udf("text"), len(features)).alias("plus"),
        F.array().alias("minus"),
        "label",
        F.lit(1.0).alias("weight"),
    )
    pairs = generate_counterfactuals(examples, settings.identity_terms).select(
        indices_udf("sentence").alias("before"), indices_udf("swapped").alias("after")
    )
    train_df = labelled.unionByName(
        _build_pairwise_examples(pairs, settings.pairing_weight * n_examples)
    )
    weights = _fit_feature_weights(train_df, np.append(scales, BIAS_FEATURE), settings)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(float(weights[-1]), features[nonzero], weights[nonzero])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if ``score`` >= 0.5.

    Null or empty texts have no stems and are scored on the bias alone. Duplicate rows are kept.
    """
    scored = docs.withColumn("score", make_text_udf(model.score, "double")("text"))
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def _join_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    sampled = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled, max_labels), "doc_id"
    )
    return materialize(texts.drop("doc_id"), "examples").coalesce(
        get_parallelism(docs.sparkSession)
    )


def _select_top_features(
    examples: DataFrame, n_toxic: int, n_clean: int, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by chi-squared against the label, and their absolute log ratios."""
    counts = (
        examples.withColumn("text", to_utf8_bytes("text"))
        .mapInArrow(_count_features, "feature bigint, toxic double, clean double")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    n_absent = n_toxic + n_clean - toxic - clean
    chi2 = (toxic * n_clean - clean * n_toxic) ** 2 / ((toxic + clean) * (n_absent + 1))
    toxic_rate = n_toxic / (n_toxic + n_clean)
    log_ratio = F.log((toxic + toxic_rate) / n_toxic) - F.log(
        (clean + 1 - toxic_rate) / n_clean
    )
    top_features = (
        counts.filter(toxic + clean > 1)
        .orderBy(chi2.desc(), "feature")
        .limit(n_features)
    )
    top_features = top_features.select(
        "feature", F.abs(log_ratio).alias("scale")
    ).toArrow()
    return top_features["feature"].to_numpy(), top_features["scale"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        labels = batch["label"].to_numpy()
        for chunk in slice_by_size(pc.binary_length(texts).to_pylist(), SLICE_BYTES):
            row_indices, features = extract_stem_features(texts[chunk].to_pylist())
            encoded = pa.array(features).dictionary_encode()
            toxic = np.bincount(encoded.indices, labels[chunk][row_indices]).astype(
                float
            )
            clean = np.bincount(encoded.indices) - toxic
            yield pa.record_batch(
                {"feature": encoded.dictionary, "toxic": toxic, "clean": clean}
            )


def _build_pairwise_examples(pairs: DataFrame, total_weight: float) -> DataFrame:
    """Return one row per distinct feature difference and label, weighted by frequency."""
    diffs = pairs.groupBy(
        F.array_except("before", "after").alias("plus"),
        F.array_except("after", "before").alias("minus"),
    ).count()
    # MLlib ignores zero-variance features, so at least one row must omit the bias feature.
    empty_diff = pairs.sparkSession.range(1).select(F.array(), F.array(), F.lit(1))
    diffs = materialize(diffs.union(empty_diff), "changes")
    n_pairs = diffs.agg(F.sum("count")).first()[0]
    has_diff = F.size("plus") + F.size("minus") > 0
    weight = F.when(has_diff, F.col("count") * (total_weight / n_pairs)).otherwise(1.0)
    return diffs.select(
        "plus",
        "minus",
        F.explode(F.lit([0.0, 1.0])).alias("label"),
        weight.alias("weight"),
    )


def _fit_feature_weights(
    df: DataFrame, scales: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Fit a logistic regression and return the weights of the unscaled features."""
    # Materialising the deduplicated rows first also limits each task to one Python worker.
    df = df.groupBy("plus", "minus", "label").agg(F.sum("weight").alias("weight"))
    df = materialize(df, "distinct-rows")
    df = materialize(
        df.select("label", "weight", _signed_feature_vector(scales).alias("features")),
        "rows",
    )
    n_rows, total_weight = df.agg(F.count("*"), F.sum("weight")).first()
    classifier = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=settings.penalty / total_weight,
        elasticNetParam=0.8,
        maxIter=settings.max_iterations,
    )
    n_partitions = math.ceil(n_rows / max_group_rows(df.sparkSession))
    return classifier.fit(df.coalesce(n_partitions)).coefficients.toArray() * scales


def _signed_feature_vector(scales: np.ndarray) -> Column:
    """Build a sparse vector with ``scales`` at the ``plus`` indices, ``-scales`` at ``minus``."""

    @F.udf(VectorUDT(), useArrow=False)
    def to_sparse_vector(plus: list[int], minus: list[int]) -> SparseVector:
        return SparseVector(
            len(scales), zip(plus + minus, np.append(scales[plus], -scales[minus]))
        )

    return to_sparse_vector("plus", "minus")
