"""Size thresholds for choosing between equivalent execution strategies.

Exceeding a threshold never drops rows: operators split the group or use a shuffle join instead.
"""

import math

from pyspark.sql import DataFrame, SparkSession

MAX_GROUP_ROWS = "spark.spatewatch.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.spatewatch.maxBroadcastRows"
TASK_ROWS = "spark.spatewatch.taskRows"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task processes."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow, fixed-width table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "1000000"))


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is within the threshold, otherwise a sort-merge join.

    The merge hint matters too: Spark estimates size from compressed bytes and ignores how many
    rows a generator produces, so without a hint it may broadcast a table that is far too large.
    """
    return df.hint(
        "broadcast" if n_rows <= max_broadcast_rows(df.sparkSession) else "merge"
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the target partition count for a large shuffle on this cluster."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that bounds the number of rows per task.

    Counts above one are rounded up to a multiple of the parallelism to use every core.
    Adaptive query execution sizes partitions by compressed bytes and never adds any, so a task
    that sorts or groups narrow rows would otherwise need ever more memory as the input grows.
    """
    min_partitions = math.ceil(n_rows / int(spark.conf.get(TASK_ROWS, "400000")))
    return (
        1
        if min_partitions <= 1
        else math.ceil(min_partitions / get_parallelism(spark)) * get_parallelism(spark)
    )


def repartition_by_keys(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using the estimated ``n_rows`` to bound the partition size."""
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > 1
        else df.repartition(*keys)
    )


def repartition_scan(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for a file scan with few but expensive rows."""
    parallelism = get_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
