"""Persist linear models as Parquet tables so they can be reused across runs."""

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from spatewatch.models.store import get_current_version, save_version


def save_weights(
    spark: SparkSession,
    path: str,
    features: np.ndarray,
    weights: np.ndarray,
    **details: Any
) -> None:
    """Save ``weights``, one row per feature, as the current version at ``path``."""
    columns = {
        "place": np.arange(len(features)),
        "feature": features,
        "weights": pa.array(weights.tolist(), pa.list_(pa.float64())),
    }
    weights_df = spark.createDataFrame(pa.table(columns)).coalesce(1)
    save_version(spark, path, weights_df.write.parquet, shape=weights.shape, **details)


def load_weights(
    spark: SparkSession, path: str
) -> tuple[np.ndarray, np.ndarray, dict[str, Any]]:
    """Load the features, weights and metadata of the current version at ``path``."""
    version_path, details = get_current_version(spark, path)
    table = spark.read.parquet(version_path).toArrow().sort_by("place")
    weights = np.array(table["weights"].to_pylist(), float).reshape(details["shape"])
    return table["feature"].to_numpy(), weights, details
