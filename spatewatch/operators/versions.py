"""Deduplication of redelivered and corrected records to their latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(
    rows: DataFrame, keys: Sequence[str], ranking: Sequence[str], *summaries: Column
) -> DataFrame:
    """Return the top row per key, ordered by the ``ranking`` columns descending with nulls last.

    ``summaries`` are additional aggregates over all versions. The row is selected by aggregation,
    so duplicates of a hot key are combined before the shuffle. The selection does not depend on
    how rows are batched, which makes merges idempotent.
    """
    aggregated = rows.groupBy(*keys).agg(
        F.max(F.struct(*ranking)).alias("_winner"), *summaries
    )
    return aggregated.select(*keys, "_winner.*", *aggregated.columns[len(keys) + 1 :])
