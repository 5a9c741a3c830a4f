"""Cluster regions by their monthly rainfall profile."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatewatch.defaults import SEED
from spatewatch.storage.scratch import cached, materialize

MONTHS = 12
PROFILES_PER_TASK = 200_000
MAX_ITERATIONS = 500
MAX_STARTS = 10


def assign_regimes(
    profiles: DataFrame, n_regimes: int = 4, seed: int = SEED
) -> DataFrame:
    """Add each region's ``regime`` and its Euclidean ``distance`` from that regime's centroid."""
    profiles = materialize(profiles, "profiles")
    distinct = profiles.select("profile").distinct().limit(n_regimes + 1).collect()
    if len(distinct) <= n_regimes:
        lookup = F.lit(sorted(row.profile for row in distinct)).cast(
            "array<array<double>>"
        )
        regime = F.array_position(lookup, F.col("profile")) - 1
        assigned = profiles.withColumn("regime", regime.cast("int"))
    else:
        assigned = _fit_kmeans(profiles, n_regimes, seed)

    month_cols = [F.col("profile")[month] for month in range(MONTHS)]
    centroids = assigned.groupBy("regime").agg(
        F.array(*map(F.avg, month_cols)).alias("mean")
    )
    squared_diffs = [
        (value - F.col("mean")[month]) ** 2 for month, value in enumerate(month_cols)
    ]
    return assigned.join(F.broadcast(centroids), "regime").select(
        *profiles.columns, "regime", F.sqrt(sum(squared_diffs)).alias("distance")
    )


def _fit_kmeans(profiles: DataFrame, n_regimes: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    n_partitions = math.ceil(profiles.count() / PROFILES_PER_TASK)
    # Seeded initialisation depends on partitioning and row order, so make both deterministic.
    partitioned = profiles.repartition(n_partitions, "region_id").sortWithinPartitions(
        "region_id"
    )
    with cached(
        partitioned.withColumn("features", array_to_vector(F.col("profile")))
    ) as vectors:
        for attempt in range(MAX_STARTS):
            model = KMeans(
                k=n_regimes,
                seed=seed + attempt,
                maxIter=MAX_ITERATIONS,
                tol=1e-6,
                predictionCol="regime",
            ).fit(vectors)
            if sum(size > 0 for size in model.summary.clusterSizes) == n_regimes:
                return materialize(model.transform(vectors).drop("features"), "regimes")
    raise RuntimeError(
        f"k-means found fewer than {n_regimes} regimes in {MAX_STARTS} starts"
    )
