"""Tests for storm footprints on the rainfall grid. The storm and grid cells are synthetic."""

import re
from datetime import datetime

from spatewatch.operators.storm_rain import rain_footprints
from tests.support import make_df, get_physical_plan, collect_sorted_tuples


def test_counts_cell_near_multiple_points_once_without_grouping_by_storm_and_cell(
    spark,
):
    noon = datetime(2024, 7, 1, 12)
    track_rows = [
        ("a", noon, 10.0, 80.0),
        ("a", noon, 10.1, 80.0),
        ("a", noon, 11.5, 81.5),
    ]
    points_df = make_df(
        spark, track_rows, "sid string, iso_time timestamp_ntz, lat double, lon double"
    )
    cell_rows = [
        (noon, 10.0, 80.1, 2.0),
        (noon, 11.5, 81.6, 4.0),
        (noon, 10.0, 81.5, 99.0),
    ]
    schema = "obs_time timestamp_ntz, lat double, lon double, rainfall_mm double"
    footprints_df = rain_footprints(points_df, make_df(spark, cell_rows, schema))
    assert collect_sorted_tuples(footprints_df) == [("a", noon.date(), 2, 3.0, 4.0)]
    assert not re.search(r"Keys .*\bsid#.*\blat#", get_physical_plan(footprints_df))
