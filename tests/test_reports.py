"""Test storm days, alerts and outlooks against hand-computed cases."""

from datetime import date, timedelta
from math import nan

from spatewatch.functions.periods import Period
from spatewatch.operators import alerts, reports, storms
from spatewatch.sources.tables import read_regions
from tests.support import make_df, collect_sorted_tuples

TODAY = date(2024, 7, 15)
PREDICTION_SCHEMA = (
    "region_id bigint, obs_date date, flood_prob double, cyclone_prob double"
)


def day(offset):
    return TODAY + timedelta(days=offset)


def test_blank_reading_uses_default_pressure_and_still_sets_cyclone_flag(spark):
    readings = [
        (0, "40", "990"),
        (0, "55", "980"),
        (1, "55", "980"),
        (1, " ", " "),
        (2, " ", " "),
    ]
    track_rows = [
        {
            "iso_time": f"{day(n)} 03:00:00",
            "lat": "15",
            "lon": "71",
            "wmo_wind": w,
            "wmo_pres": p,
        }
        for n, w, p in readings
    ]
    tracks = make_df(spark, track_rows, "storm_tracks")
    storm_days = storms.regional_storm_days(
        tracks, read_regions(spark, None), Period.of_years(2024)
    )
    rain = make_df(
        spark, [(1, day(n)) for n in range(4)], "region_id bigint, obs_date date"
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(storms.with_storm_readings(rain, storm_days))
    ] == [
        (55, 990, 980, 1),
        (55, 1013, 980, 1),
        (0, 1013, 1013, 1),
        (0, 1013, 1013, 0),
    ]


def test_alert_messages_are_formatted_per_hazard(spark):
    rows = [(1, TODAY, 0.725, 0.875), (2, TODAY, 0.7, nan)]
    alerts_df = alerts.with_messages(
        alerts.filter_high_risk(make_df(spark, rows, PREDICTION_SCHEMA))
    )
    assert collect_sorted_tuples(alerts_df, "message") == [
        ("⚠️ Flood Risk High on 2024-07-15 — Probability: 0.72",),
        ("🌀 Cyclone Risk High on 2024-07-15 — Probability: 0.88",),
    ]


def test_outlook_prioritizes_today_and_covers_seven_days(spark):
    rows = [
        (1, day(0), 0.75, 0.9),
        (1, day(3), 0.9, None),
        (2, day(0), 0.2, 0.2),
        (2, day(6), 0.8, 0.1),
        (2, day(6), 0.1, 0.1),
        (2, day(7), 0.1, 0.8),
        (3, day(-1), 0.9, 0.9),
    ]
    regions = spark.range(1, 4).toDF("region_id")
    outlook = reports.outlook(make_df(spark, rows, PREDICTION_SCHEMA), regions, TODAY)
    assert collect_sorted_tuples(
        outlook, "region_id", "hazard", "days_covered", "message"
    ) == [
        (1, "cyclone", 2, "🌀 **Cyclone risk TODAY: 0.90**"),
        (1, "flood", 2, "🚨 **Flood risk TODAY: 0.75**"),
        (2, "cyclone", 2, "🟢 No significant cyclone risk this week."),
        (2, "flood", 2, "⚠️ Flood risk THIS WEEK: 0.80."),
        (3, "cyclone", 0, "🟢 No significant cyclone risk this week."),
        (3, "flood", 0, "🟢 No significant flood risk this week."),
    ]


def test_risk_ranking_returns_top_ten_and_breaks_ties_by_lower_id(spark):
    rows = [
        (region, TODAY, 0.9 if region == 12 else 0.8, 0.0) for region in range(1, 13)
    ]
    alert_days = alerts.get_alert_days(make_df(spark, rows, PREDICTION_SCHEMA))
    ranking = collect_sorted_tuples(
        alerts.rank_regions_by_risk(alert_days, read_regions(spark, None)),
        "place",
        "region_id",
    )
    assert ranking == list(enumerate([12, *range(1, 10)], start=1))
