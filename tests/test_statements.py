"""Test that plans return the same rows as their reference SQL statements."""

import pytest

from spatewatch.plans.catalog import PLANS
from spatewatch.plans.statements import load_statements
from tests.support import assert_same_rows, run_plan_sql

SQL_PLAN_NAMES = sorted(load_statements())

# These statements do a full replay or an all-pairs comparison, so they only suit tiny tables.
QUADRATIC_PLANS = ("flood_days_as_known",)


@pytest.mark.parametrize(
    "name",
    [
        "alert_cutoff_sweep",
        "alert_delivery",
        "areal_mean_refresh",
        "build_dashboard",
        "feature_drift",
        "flood_days_monthly",
        "monthly_risk_refresh",
        "rain_csv_export",
        "stream_flood_features",
    ],
)
def test_plan_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(PLANS[name](spark, empty_dir), run_plan_sql(empty_dir, name))
