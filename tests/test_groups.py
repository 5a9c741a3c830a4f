"""Tests that sliced groups match plain window results and no task gets an entire skewed group."""

from datetime import date, timedelta

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from spatewatch.limits import MAX_GROUP_ROWS
from spatewatch.operators.groups import SkewAwareGroups
from spatewatch.operators.rainfall import regional_sums, with_flood_labels
from tests.support import assert_same_rows, make_df, settings, collect_sorted_tuples

RAIN_SCHEMA = "region_id bigint, obs_date date, rainfall_mm double"

rain_rows = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, 3]),
        st.dates(date(2023, 12, 28), date(2024, 1, 4)),
        st.none() | st.integers(0, 12).map(lambda quarters: quarters / 4),
    ),
    min_size=25,
    max_size=90,
)


def make_rain_series(spark, values):
    days = [date(2023, 12, 30) + timedelta(days=n * n) for n in range(len(values))]
    return make_df(
        spark, [(1, day, value) for day, value in zip(days, values)], RAIN_SCHEMA
    )


def test_rolling_sums_use_row_frames_across_gaps_and_years_and_skip_nulls(spark):
    sums_df = regional_sums(
        make_rain_series(spark, [None, 1.0, None, 2.0, None, None, None])
    ).rows
    assert [row[1] for row in collect_sorted_tuples(sums_df, "obs_date", "rain3d")] == [
        None,
        1,
        1,
        3,
        2,
        2,
        None,
    ]


def all_sliced(rows, key):
    return SkewAwareGroups((key,), ordinary=rows.limit(0), oversized=rows)


@pytest.mark.parametrize("grouping", [SkewAwareGroups.bounded, all_sliced])
def test_percentiles_interpolate_and_ties_stay_exact(spark, grouping):
    values = (
        [(1, float(n)) for n in range(1, 11)] + [(2, 0.1)] * 10 + [(3, None), (4, 5.0)]
    )
    groups = grouping(make_df(spark, values, "key int, value double"), "key")
    p90_by_key = dict(
        collect_sorted_tuples(
            groups.with_percentile("p90", F.col("value"), 0.9).rows, "key", "p90"
        )
    )
    assert p90_by_key == {1: pytest.approx(9.1), 2: 0.1, 3: None, 4: 5.0}


@examples(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rain_rows)
def test_sliced_sums_and_thresholds_match_pandas(spark, rows):
    expected = pd.DataFrame(rows, columns=["region_id", "obs_date", "rainfall_mm"])
    expected = expected.astype({"rainfall_mm": float}).sort_values(
        list(expected.columns)
    )
    for window_size in (3, 7, 10):
        rolling = expected.groupby("region_id").rainfall_mm.rolling(
            window_size, min_periods=1
        )
        expected[f"rain{window_size}d"] = rolling.sum().droplevel(0)
    expected["threshold"] = expected.groupby("region_id").rain7d.transform(
        "quantile", 0.9
    )

    with settings(spark, {MAX_GROUP_ROWS: 10}):
        actual_df = with_flood_labels(
            regional_sums(make_df(spark, rows, RAIN_SCHEMA).repartition(3))
        ).rows
        assert_same_rows(
            actual_df.drop("flooded"), pa.table(expected.reset_index(drop=True))
        )


def test_running_totals_and_maxima_do_not_depend_on_slicing(spark):
    df = spark.range(500).selectExpr("id % 3 AS key", "id", "id % 7 AS n")
    unsliced_df, sliced_df = (
        grouping(df, "key")
        .with_running_totals(["id"], "n")
        .with_earlier_max(["id"], "record", F.hash("id"))
        .rows
        for grouping in (SkewAwareGroups.bounded, all_sliced)
    )
    assert_same_rows(sliced_df, unsliced_df)


def test_duplicate_rows_are_distributed_across_slices(spark):
    skewed_df = spark.range(9000).select(
        F.greatest(F.col("id") - 3000, F.lit(0)).alias("key")
    )

    def build_running_count(window):
        return {
            "seen": F.count("*").over(window.rowsBetween(Window.unboundedPreceding, 0))
        }

    with settings(spark, {MAX_GROUP_ROWS: 1000}):
        groups = SkewAwareGroups.of(skewed_df.withColumn("value", F.lit(1)), "key")
        result_df = groups.with_lookback(["value"], 2, build_running_count).rows
        n_rows, max_window_rows = result_df.agg(F.count("*"), F.max("seen")).first()
    assert n_rows == 9000
    assert max_window_rows <= 1000
