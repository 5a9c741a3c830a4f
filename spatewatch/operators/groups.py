"""Exact, skew-aware window functions and percentiles over grouped data.

A window or an exact percentile processes each group in a single task. ``SkewAwareGroups`` counts
group sizes once and splits off the oversized groups. Ordinary groups use a standard window, with
one shuffle regardless of how many steps follow. Oversized groups are range-partitioned into slices
that run in parallel, and each slice receives only the state it needs from the preceding slices.

Sort orders are given as column names and are ascending with nulls last. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spatewatch.limits import (
    broadcast_if_small,
    repartition_by_keys,
    max_broadcast_rows,
    max_group_rows,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from spatewatch.storage.scratch import prepare_lookup_table, materialize

Transform = Callable[[DataFrame], DataFrame]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by ``keys``, with groups too large for one task in a separate DataFrame."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None
    n_ordinary: int = 0  # Total row count of the ordinary groups, if computed

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> SkewAwareGroups:
        """Create groups of unknown size, running one pre-aggregated count to detect skew."""
        spark = df.sparkSession
        group_sizes = df.groupBy(*keys).count()
        is_skewed = F.col("count") > max_group_rows(spark)
        skewed_key_cols = [F.when(is_skewed, F.col(key)).alias(key) for key in keys]
        row_counts = group_sizes.groupBy(
            is_skewed.alias("_large"), *skewed_key_cols
        ).agg(F.sum("count").alias("_n"))
        row_counts = row_counts.limit(max_broadcast_rows(spark) + 2).toArrow()
        skewed_keys = row_counts.filter(row_counts["_large"]).select(list(keys))
        n_ordinary = sum(
            row_counts["_n"].filter(pc.invert(row_counts["_large"])).to_pylist()
        )
        if not skewed_keys.num_rows:
            return cls(keys, df, None, n_ordinary)
        if skewed_keys.num_rows <= max_broadcast_rows(spark):
            skewed_keys_df = spark.createDataFrame(skewed_keys)
        else:
            skewed_keys_df = group_sizes.filter(is_skewed).select(*keys)
        skewed_keys_df = broadcast_if_small(skewed_keys_df, skewed_keys.num_rows)
        ordinary = df.join(skewed_keys_df, list(keys), "left_anti").select(*df.columns)
        return cls(
            keys, ordinary, df.join(skewed_keys_df, list(keys), "left_semi"), n_ordinary
        )

    @classmethod
    def bounded(cls, df: DataFrame, *keys: str) -> SkewAwareGroups:
        """Create groups known to be small, such as a series with one row per calendar day."""
        return cls(keys, df, None)

    @property
    def rows(self) -> DataFrame:
        """The union of the ordinary and oversized groups."""
        if self.oversized is None:
            return self.ordinary
        return self.ordinary.unionByName(self.oversized)

    def map(self, transform: Transform) -> SkewAwareGroups:
        """Apply a transform, which must preserve the keys and must not enlarge any group."""
        return self._branch(transform, transform)

    def gathered(self, all_tasks: bool = False) -> SkewAwareGroups:
        """Repartition the ordinary groups so that later aggregations within them need no shuffle.

        Only the first key is used for partitioning, so it should be nearly unique per group.
        Oversized groups stay distributed and are pre-aggregated map-side. ``all_tasks`` stops Spark
        from coalescing small partitions, for rows that are expensive to process for their size.
        """
        spark = self.ordinary.sparkSession
        partition_key = self.keys[0]
        if not all_tasks:
            return replace(
                self,
                ordinary=repartition_by_keys(
                    self.ordinary, self.n_ordinary, partition_key
                ),
            )
        n_partitions = max(
            get_shuffle_partitions(spark),
            estimate_num_partitions(spark, self.n_ordinary),
        )
        return replace(
            self, ordinary=self.ordinary.repartition(n_partitions, partition_key)
        )

    def with_lookback(
        self, order_by: Sequence[str], lookback: int, build_columns: WindowColumns
    ) -> SkewAwareGroups:
        """Add window columns computed over the current row and up to ``lookback`` preceding rows."""
        return self._branch(
            lambda df: df.withColumns(build_columns(_window(self.keys, order_by))),
            lambda df: _sliced_lookback(
                df, self.keys, order_by, lookback, build_columns
            ),
        )

    def with_running_totals(
        self, order_by: Sequence[str], *count_cols: str
    ) -> SkewAwareGroups:
        """Add each column's inclusive running sum ``running_<col>`` and group sum ``total_<col>``.

        The ``order_by`` columns must uniquely identify each row within a group.
        """
        group_window = Window.partitionBy(*self.keys)
        running_window = _window(self.keys, order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_totals = {
            f"running_{name}": F.sum(name).over(running_window) for name in count_cols
        }
        group_totals = {
            f"total_{name}": F.sum(name).over(group_window) for name in count_cols
        }
        return self._branch(
            lambda df: df.withColumns({**running_totals, **group_totals}),
            lambda df: _sliced_running_totals(df, self.keys, order_by, count_cols),
        )

    def with_earlier_max(
        self, order_by: Sequence[str], output_col: str, value: Column
    ) -> SkewAwareGroups:
        """Add the maximum over all preceding rows. ``order_by`` must be unique within a group."""
        return self._branch(
            lambda df: df.withColumn(
                output_col, F.max(value).over(_preceding_window(self.keys, order_by))
            ),
            lambda df: _sliced_preceding_max(
                df, self.keys, order_by, output_col, value
            ),
        )

    def with_percentile(
        self, output_col: str, value: Column, quantile: float
    ) -> SkewAwareGroups:
        """Add the group's exact, linearly interpolated quantile of the non-null values."""
        group_window = Window.partitionBy(*self.keys)

        def with_sliced_percentile(df: DataFrame) -> DataFrame:
            percentiles = _sliced_percentile(df, self.keys, output_col, value, quantile)
            return df.join(
                prepare_lookup_table(percentiles, "percentiles"),
                list(self.keys),
                "left",
            )

        return self._branch(
            lambda df: df.withColumn(
                output_col, F.percentile(value, quantile).over(group_window)
            ),
            with_sliced_percentile,
        )

    def _branch(
        self, transform_ordinary: Transform, transform_oversized: Transform
    ) -> SkewAwareGroups:
        oversized = (
            None if self.oversized is None else transform_oversized(self.oversized)
        )
        return replace(
            self, ordinary=transform_ordinary(self.ordinary), oversized=oversized
        )


def _window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return _window(keys, order_by).rowsBetween(Window.unboundedPreceding, -1)


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as ``_slice``, materializing to keep the sampled bounds stable."""
    n_slices = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(
        n_slices, *keys, *map(F.asc_nulls_last, order_by)
    )
    return materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Put each slice in its own partition; hash partitioning would distribute them unevenly."""
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), "_slice")


def _sliced_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: WindowColumns,
) -> DataFrame:
    # A row ID breaks ties so that identical rows can span slices. Materialize it before the
    # shuffle because a retried task could assign different IDs.
    numbered = materialize(
        df.withColumn("_row", F.monotonically_increasing_id()), "numbered"
    )
    order_by = [*order_by, "_row"]
    sliced = _assign_range_slices(numbered, keys, order_by)

    reverse_window = Window.partitionBy(*keys, "_slice").orderBy(
        *map(F.desc_nulls_first, order_by)
    )
    ranked = sliced.withColumn("_from_end", F.row_number().over(reverse_window))
    tail_rows = ranked.filter(F.col("_from_end") <= lookback)
    target_slices = F.collect_set("_slice").over(
        _window(keys, order_by).rowsBetween(1, lookback)
    )
    overlap_rows = tail_rows.withColumn(
        "_borrowers", F.array_remove(target_slices, F.col("_slice"))
    ).select(
        *numbered.columns,
        F.explode("_borrowers").alias("_slice"),
        F.lit(True).alias("_lent"),
    )
    return (
        _repartition_by_slice(
            sliced.withColumn("_lent", F.lit(False)).unionByName(overlap_rows)
        )
        .withColumns(build_columns(_window([*keys, "_slice"], order_by)))
        .filter(~F.col("_lent"))
        .drop("_row", "_slice", "_lent")
    )


def _sliced_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    sliced = _assign_range_slices(df, keys, order_by)
    preceding_slices = _preceding_window(keys, ["_slice"])
    subtotals = sliced.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    slice_offsets = subtotals.select(
        *keys,
        "_slice",
        *[
            F.zeroifnull(F.sum(name).over(preceding_slices)).alias(f"running_{name}")
            for name in count_cols
        ],
        *[
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"total_{name}")
            for name in count_cols
        ],
    )
    running_window = _window([*keys, "_slice"], order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_totals = {
        f"running_{n}": F.col(f"running_{n}") + F.sum(n).over(running_window)
        for n in count_cols
    }
    joined = sliced.join(
        prepare_lookup_table(slice_offsets, "slice-totals"), [*keys, "_slice"]
    )
    return _repartition_by_slice(joined).withColumns(running_totals).drop("_slice")


def _sliced_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value: Column,
) -> DataFrame:
    sliced = _assign_range_slices(df, keys, order_by)
    slice_maxima = sliced.groupBy(*keys, "_slice").agg(F.max(value).alias(output_col))
    preceding_maxima = slice_maxima.withColumn(
        output_col, F.max(output_col).over(_preceding_window(keys, ["_slice"]))
    )
    joined = sliced.join(
        prepare_lookup_table(preceding_maxima, "slice-peaks"), [*keys, "_slice"]
    )
    max_in_slice = F.max(value).over(_preceding_window([*keys, "_slice"], order_by))
    return (
        _repartition_by_slice(joined)
        .withColumn(output_col, F.greatest(output_col, max_in_slice))
        .drop("_slice")
    )


def _sliced_percentile(
    df: DataFrame, keys: Sequence[str], output_col: str, value: Column, quantile: float
) -> DataFrame:
    value_counts = (
        df.select(*keys, value.alias("value")).dropna().groupBy(*keys, "value").count()
    )
    cumulative_counts = _sliced_running_totals(value_counts, keys, ["value"], ["count"])
    position = F.col("position")
    bounds = (
        cumulative_counts.withColumn("position", (F.col("total_count") - 1) * quantile)
        .groupBy(*keys, "position")
        .agg(
            F.min(
                F.when(F.col("running_count") > F.floor(position), F.col("value"))
            ).alias("low"),
            F.min(
                F.when(F.col("running_count") > F.ceil(position), F.col("value"))
            ).alias("high"),
        )
    )
    low, high = F.col("low"), F.col("high")
    interpolated = (F.ceil(position) - position) * low + (
        position - F.floor(position)
    ) * high
    return bounds.select(
        *keys, F.when(low == high, low).otherwise(interpolated).alias(output_col)
    )
