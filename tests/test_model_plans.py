"""Test output schemas and score invariants of plans that train their own random forests."""

from spatewatch.plans import files, streams
from spatewatch.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    auc,
    run_plan_sql,
    collect_sorted_tuples,
    check_schema_and_collect,
)

DAY_KEY_SCHEMA = "region_id long, obs_date date"
TIMESTEP_KEY_SCHEMA = "region_id long, obs_time timestamp_ntz"
SCORES_SCHEMA = "flood_prob double, cyclone_prob double"


def test_stream_alerts(spark, tiny_dir):
    result = streams.stream_alerts(spark, tiny_dir)
    check_schema_and_collect(
        result,
        f"{DAY_KEY_SCHEMA}, hazard string, probability double, issued_at timestamp_ntz",
    )
    keys = result.columns[:3]
    assert_same_rows(
        result.select(*keys), run_plan_sql(tiny_dir, "alert_delivery").select(keys)
    )
