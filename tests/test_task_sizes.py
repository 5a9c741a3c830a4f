"""Test that partition sizes stay bounded as the input grows, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from spatewatch.limits import TASK_ROWS
from spatewatch.operators import features
from spatewatch.operators.groups import SkewAwareGroups
from tests.support import settings


@pytest.fixture
def rain(spark):
    with settings(spark, {TASK_ROWS: 500}):
        yield spark.range(12_000).selectExpr(
            "id div 5 AS region_id",
            "date_add(DATE '2020-01-01', int(id % 5)) AS obs_date",
            "id / 7D AS rainfall_mm",
        )


def assert_small_partitions(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 12_000 and max(sizes) < 1_000


def test_skew_aware_groups_have_bounded_partition_sizes(rain):
    assert_small_partitions(SkewAwareGroups.of(rain, "region_id").gathered().rows)


def test_scoring_rows_have_bounded_partition_sizes(rain):
    assert_small_partitions(features.trailing_sums_for_scoring(rain))


def test_cyclone_examples_have_bounded_partition_sizes(rain):
    storm_days = rain.filter("region_id < 9").selectExpr(
        "region_id", "obs_date", "40D AS wind", "990D AS pressure"
    )
    examples = features.cyclone_examples(rain, storm_days.hint("merge"))
    assert_small_partitions(examples)
    assert examples.filter("cyclone_flag = 1").count() == 45


def test_flood_examples_have_bounded_partition_sizes(rain):
    assert_small_partitions(features.flood_examples(rain))
