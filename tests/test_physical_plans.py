"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from spatewatch.defaults import SCORED_PERIOD
from spatewatch.operators.storms import regional_storm_days, with_storm_readings
from spatewatch.plans import grid, rainfall, reports, storms
from spatewatch.plans.catalog import PLANS
from spatewatch.sources.tables import read_table
from tests.support import get_physical_plan, settings


@pytest.fixture
def explain(spark, tiny_dir):
    return lambda plan: get_physical_plan(plan(spark, tiny_dir))


def count(node_name, plan_text):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("grid_region_clip", 0),
        ("tracks_region_clip", 0),
        ("risk_alerts", 0),
        ("areal_mean", 1),
        ("flood_features", 1),
        ("flood_thresholds", 1),
        ("storm_catalog", 1),
        ("class_report", 1),
        ("calendar_day_rain_sums", 1),
        ("cell_flood_thresholds", 1),
        ("flood_days_monthly", 2),
        ("flood_warning_lead_time", 2),
    ],
)
def test_plans_have_expected_shuffle_count_and_use_equi_joins(explain, name, shuffles):
    plan_text = explain(PLANS[name])
    assert count("Exchange", plan_text) == shuffles
    assert "NestedLoop" not in plan_text and "Cartesian" not in plan_text


def test_scans_use_predicate_pushdown_and_column_pruning(explain):
    assert "GreaterThanOrEqual(lat," in explain(grid.areal_mean)
    assert "received_at" not in explain(grid.areal_mean)
    assert "LessThan(obs_date,2024-01-01)" in explain(rainfall.flood_thresholds)
    assert "GreaterThanOrEqual(iso_time,2024-01-01)" in explain(storms.scoring_features)
    assert "GreaterThan(flood_prob,0.7)" in explain(reports.risk_alerts)


@pytest.mark.parametrize("plan", [rainfall.series_preview, reports.top_risk_regions])
def test_top_n_limit_is_applied_before_shuffle(explain, plan):
    assert count("WindowGroupLimit", explain(plan)) == 2


def test_skew_join_is_used_when_storm_days_exceed_broadcast_limit(
    spark, odd_dir, tight_limits
):
    date_expr = (
        "date_add(DATE '2024-01-02', int(if(id % 2 = 0, 0, id % 300))) AS obs_date"
    )
    rain = spark.range(0, 100_000, 1, 8).selectExpr(
        "1L AS region_id", date_expr, "id AS rainfall_mm"
    )
    inputs = [
        read_table(spark, odd_dir, name) for name in ("storm_tracks", "watch_regions")
    ]
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        joined = with_storm_readings(rain, regional_storm_days(*inputs, SCORED_PERIOD))
        assert joined.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined)


def test_index_over_size_limit_is_not_broadcast(explain, tight_limits):
    assert "Broadcast" not in explain(grid.areal_mean)
