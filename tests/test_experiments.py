"""Tests for model plans: output rows against reference SQL, and scores on held-out days."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from spatewatch.models.regimes import assign_regimes
from spatewatch.plans.statements import load_statements
from spatewatch.sources.tables import read_table
from tests.support import auc, make_df, run_sql, collect_sorted_tuples

LABEL_COLUMNS = ["region_id", "obs_date", "rain7d", "flooded"]
PREDICTION_SCHEMA = pa.schema(
    {"split": pa.string(), "probability": pa.float64(), "predicted": pa.int32()}
)


def query_labels(data_dir, condition):
    columns = "region_id, obs_date, rain7d, coalesce(flooded, 0) AS flooded"
    labels_sql = load_statements()["flood_labels"]
    return run_sql(data_dir, f"SELECT {columns} FROM ({labels_sql}) WHERE {condition}")


def read_cyclone_inputs(spark, data_dir):
    return [
        read_table(spark, data_dir, name)
        for name in ("daily_rain", "storm_tracks", "watch_regions")
    ]


@pytest.mark.parametrize("levels", [[], [1, 1, 2], [1] * 50 + [2, 3, 4, 5]])
def test_identical_profiles_share_regime_and_no_regime_is_empty(spark, levels):
    rows = [(region, [float(level)] * 12) for region, level in enumerate(levels)]
    assignments = assign_regimes(
        make_df(spark, rows, "region_id bigint, profile array<double>")
    ).collect()
    assert len({(row.profile[0], row.regime) for row in assignments}) == len(
        set(levels)
    )
    assert {row.regime for row in assignments} == set(range(min(4, len(set(levels)))))
