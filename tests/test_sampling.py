from collections import Counter

import pytest
from pyspark.sql import functions as F
from spatewatch.plans import evaluation
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def make_labelled_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).select(
        "id", (F.col("id") >= n_negative).cast("int").alias("label")
    )


def test_stratified_split_preserves_rows_and_is_balanced_across_months(
    spark, small_dir
):
    split = evaluation.stratified_split(spark, small_dir).toArrow()
    labelled_sql = (
        "SELECT region_id, obs_date, flooded FROM risk_scores WHERE flooded IS NOT NULL"
    )
    assert_same_rows(split.drop_columns("split"), run_sql(small_dir, labelled_sql))
    pdf = split.to_pandas(date_as_object=False)
    monthly_test_fraction = (
        (pdf.split == "test").groupby(pdf.obs_date.dt.to_period("M")).mean()
    )
    assert monthly_test_fraction.between(0.14, 0.26).all()


def test_oversampling_duplicates_minority_rows_on_edge_case_data(
    spark, odd_dir, tight_limits
):
    rows = collect_sorted_tuples(evaluation.oversample_minority(spark, odd_dir))
    label_counts = Counter(row[3] for row in rows)
    assert label_counts[0] == label_counts[1]
    assert {row[:4] for row in rows if row[4]} <= {
        row[:4] for row in rows if row[3] and not row[4]
    }
