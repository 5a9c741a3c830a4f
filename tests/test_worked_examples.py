"""Test plans against hand-calculated expected results using synthetic data."""

from datetime import date, datetime
from math import nan

import pytest
from pytest import approx

from spatewatch.operators.climatology import estimate_return_levels
from spatewatch.operators.rainfall import parse_rain_deliveries
from spatewatch.plans.catalog import PLANS
from tests.odd_tables import write_tables
from tests.support import make_df, collect_sorted_tuples

REGION = (1, "Coast", 10.0, 20.0, 70.0, 80.0, 65.0, "coast")

# Length of one degree of arc on a great circle.
KM_PER_DEGREE = 111.19493


@pytest.fixture
def answer(spark, tmp_path):
    def run_plan(plan_name, **tables):
        data_dir = write_tables(tmp_path, {"watch_regions": [REGION], **tables})
        return collect_sorted_tuples(PLANS[plan_name](spark, data_dir))

    return run_plan


def july(day):
    return date(2024, 7, day)


def rain(day, amount, received_at="2025-01-01"):
    return 1, str(day), amount, datetime.fromisoformat(str(received_at))


def make_grid_cell(day, amount, lat=15.0):
    return 1, datetime(2024, 7, day), lat, 75.0, amount, datetime(2025, 1, 1)


def score(day, flood_risk, cyclone_risk=0.0, flooded=0, issued=1):
    return 1, day, 1.0, flooded, 0, flood_risk, cyclone_risk, datetime(2024, 9, issued)


def make_track_point(sid, date_hour, wind=" ", lat=15, lon=75):
    readings = {"lat": str(lat), "lon": str(lon), "wmo_wind": str(wind)}
    return {"sid": sid, "iso_time": f"{date_hour}:00:00", **readings}


def test_gap_filled_rain(answer):
    rain_rows = [rain(july(1), 2.0), rain(july(2), None), rain(july(5), nan)]
    cells = [
        make_grid_cell(1, 9.0),
        make_grid_cell(2, 1.0),
        make_grid_cell(2, 4.0),
        make_grid_cell(4, None),
    ]
    assert answer("gap_filled_rain", daily_rain=rain_rows, rain_cells=cells) == [
        (1, july(1), 2.0, "series"),
        (1, july(2), 2.5, "grid"),
        (1, july(3), None, "missing"),
        (1, july(4), None, "missing"),
        (1, july(5), None, "missing"),
    ]


def test_rain_return_levels(spark, answer):
    # Annual maxima of 10, 20 and 30 have mean 20 and stddev 10; Gumbel factors are from reference tables.
    rain_rows = [
        rain("2020-01-01", 10.0),
        rain("2021-01-01", 20.0),
        rain("2023-01-01", None),
    ]
    rain_rows += [rain("2022-01-01", 30.0), rain("2022-01-02", 1.0)]
    gumbel_factors = {2: -0.164, 5: 0.719, 10: 1.305, 25: 2.044}
    assert answer("rain_return_levels", daily_rain=rain_rows) == [
        (1, return_period, 3, 1, approx(20 + 10 * factor, abs=0.01))
        for return_period, factor in gumbel_factors.items()
    ]
    return_levels_df = estimate_return_levels(
        parse_rain_deliveries(make_df(spark, rain_rows, "daily_rain")),
        [2],
        min_values=2,
    )
    assert collect_sorted_tuples(return_levels_df) == [(1, 2, 1, 3, None)]


def test_series_preview(answer):
    rain_rows = [rain(july(day), 1.0) for day in (9, 4, 3, 2)] + [
        rain(july(2), None),
        rain("x", 5.0),
    ]
    assert answer("series_preview", daily_rain=[*rain_rows, rain(july(2), 0.5)]) == [
        (1, 1, july(2), 0.5),
        (1, 2, july(2), 1.0),
        (1, 3, july(2), None),
        (1, 4, july(3), 1.0),
        (1, 5, july(4), 1.0),
    ]


def test_calendar_day_rain_sums(answer):
    rain_rows = [rain(july(1), 9.0, july(2)), rain(july(1), 1.0), rain(july(5), 4.0)]
    assert answer("calendar_day_rain_sums", daily_rain=rain_rows) == [
        (1, july(1), True, 1.0, 1.0, 1.0, 1.0, 1),
        (1, july(2), False, None, 1.0, 1.0, 1.0, 1),
        (1, july(3), False, None, 1.0, 1.0, 1.0, 1),
        (1, july(4), False, None, None, 1.0, 1.0, 1),
        (1, july(5), True, 4.0, 4.0, 5.0, 5.0, 2),
    ]


def test_point_in_time_flood_days(answer):
    rain_rows = [
        rain("2023-06-01", 10.0, "2023-06-02"),
        rain("2023-06-01", 0.0, "2024-01-01"),
        rain(july(1), 12.0, july(2)),
        rain(july(1), 2.0, july(3)),
        rain(july(2), 1.0, july(3)),
        rain(july(3), 8.0, july(6)),
        rain(july(4), 0.0, july(5)),
        rain(july(5), None, july(6)),
    ]
    assert answer("flood_days_as_known", daily_rain=rain_rows) == [
        (1, july(1), 2.0, 12.0, 10.0, "withdrawn"),
        (1, july(2), 3.0, 3.0, 10.0, "quiet"),
        (1, july(3), 11.0, None, 10.0, "missed"),
        (1, july(4), 11.0, 3.0, 10.0, "missed"),
        (1, july(5), 11.0, 11.0, 10.0, "seen"),
    ]


def test_storm_intensification(answer):
    winds = {"01 00": 30, "01 06": 35, "02 00": 55, "02 06": 65, "03 06": 105}
    intensifying_track = [
        make_track_point("A", f"2024-07-{day_hour}", wind)
        for day_hour, wind in winds.items()
    ]
    weakening_track = [
        make_track_point("B", "2024-07-01 00", 50),
        make_track_point("B", "2024-07-02 00", 40),
    ]
    short_track = [
        make_track_point("C", "2024-07-01 00", 20),
        make_track_point("C", "2024-07-01 21", 90),
    ]
    assert answer(
        "storm_intensification",
        storm_tracks=intensifying_track + weakening_track + short_track,
    ) == [
        ("A", 40.0, datetime(2024, 7, 2, 6)),
        ("B", -10.0, None),
    ]


def test_storm_climatology(answer):
    points = [
        make_track_point("A", "2021-05-01 00", 40),
        make_track_point("B", "2021-05-20 00", 70),
        make_track_point("C", "2023-05-09 00"),
        make_track_point("D", "2023-10-09 00"),
        make_track_point("E", "2024-05-09 00", 99, lon=120),
    ]
    assert answer("storm_climatology", storm_tracks=points) == [
        (1, 5, 2, 70.0, 0.5),
        (1, 10, 1, None, 0.25),
    ]


def test_storm_analogs(answer):
    def make_track(sid, day, lons, wind=" "):
        return [
            make_track_point(sid, f"{day} 0{hour}", wind, 0, lon)
            for hour, lon in enumerate(lons)
        ]

    tracks = [
        *make_track("new", "2024-07-01", [179, -179]),
        *make_track("shifted", "2020-07-01", [180, -178], 60),
        *make_track("longer", "2019-07-01", [179, -179, -176]),
        *make_track("too long", "2018-07-01", [179, -179, -174]),
        *make_track("not over", "2024-07-01", [179]),
    ]
    actual = answer("storm_analogs", storm_tracks=tracks * 2)
    assert [row for row in actual if row[0] == "new"] == [
        ("new", 1, "shifted", approx(KM_PER_DEGREE), 60.0),
        ("new", 2, "longer", approx(3 * KM_PER_DEGREE), None),
    ]


def test_storm_rain_footprint(answer):
    # 100 km is 0.899 degrees of latitude.
    cells = [
        make_grid_cell(1, 2.0),
        make_grid_cell(1, 4.0),
        make_grid_cell(1, 9.0, 15.89),
        make_grid_cell(1, 50.0, 15.91),
        make_grid_cell(2, 70.0),
    ]
    points = [
        make_track_point("A", "2024-07-01 00"),
        make_track_point("A", "2024-07-01 03"),
    ]
    actual = answer("storm_rain_footprint", storm_tracks=points, rain_cells=cells)
    assert actual == [("A", july(1), 2, 6.0, 9.0)]


def test_daily_risk_series_and_calendar(answer):
    scores = [score(july(1), 0.7, 0.71), score(july(2), nan, 0.2)]
    assert answer("daily_risk_series", risk_scores=scores) == [
        (1, july(1), "cyclone", 0.71, "red"),
        (1, july(1), "flood", 0.7, "blue"),
        (1, july(2), "cyclone", 0.2, "green"),
        (1, july(2), "flood", None, "blue"),
    ]
    assert answer("risk_calendar", risk_scores=scores) == [
        (1, july(1), 7, "July", 1, "Low", "High", "High"),
        (1, july(2), 7, "July", 2, "Low", "Low", "Low"),
    ]


def test_monthly_risk_series(answer):
    scores = [
        score(july(1), 0.25, None),
        score(july(31), 0.75, nan),
        score(july(9), nan, None),
    ]
    assert answer("monthly_risk_series", risk_scores=scores) == [
        (1, july(1), "cyclone", None),
        (1, july(1), "flood", 0.5),
    ]


def test_alert_episodes(answer):
    flood_risk_by_day = {1: 0.8, 2: 0.9, 3: 0.9, 4: 0.7, 5: 0.75}
    scores = [
        score(july(day), flood_risk) for day, flood_risk in flood_risk_by_day.items()
    ]
    assert answer("alert_episodes", risk_scores=scores * 2) == [
        (1, "flood", july(1), july(3), 3, 0.9, july(2)),
        (1, "flood", july(5), july(5), 1, 0.75, july(5)),
    ]


def test_alert_reversals(answer):
    rerun_scores = [score(july(1), 0.9, 0.1), score(july(1), 0.2, 0.8, issued=2)]
    flapping_scores = [
        score(july(2), flood_risk, issued=issue_day)
        for issue_day, flood_risk in enumerate([0.9, 0.1, 0.8], 1)
    ]
    assert answer("alert_reversals", risk_scores=rerun_scores + flapping_scores) == [
        (1, july(1), "cyclone", 0.1, 0.8, datetime(2024, 9, 2), "raised"),
        (1, july(1), "flood", 0.9, 0.2, datetime(2024, 9, 2), "withdrawn"),
    ]


def test_flood_warning_lead_time(answer):
    flood_days = {3, 4, 12, 20, 21, 30}
    alert_days = {1, 12, 21, 23}
    scores = [
        score(july(day), 0.9 * (day in alert_days), flooded=int(day in flood_days))
        for day in range(1, 32)
    ]
    assert answer("flood_warning_lead_time", risk_scores=scores) == [
        (1, july(3), july(4), july(1), 2, "early"),
        (1, july(12), july(12), july(12), 0, "same_day"),
        (1, july(20), july(21), july(21), -1, "late"),
        (1, july(30), july(30), None, None, "missed"),
    ]


def test_rolling_outlook(answer):
    scores = [score(july(1), 0.1), score(july(2), None), score(july(8), 0.9)]
    assert [row[1:] for row in answer("rolling_outlook", risk_scores=scores)[1::2]] == [
        (july(1), "flood", 0.1, 0.1, july(1), 2, "clear"),
        (july(2), "flood", 0.0, 0.9, july(8), 2, "this_week"),
        (july(8), "flood", 0.9, 0.9, july(8), 1, "today"),
    ]
