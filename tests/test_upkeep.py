"""Test that merges are idempotent, order-independent and recoverable after interruption."""

from pyspark.sql import functions as F

from spatewatch.functions.periods import midnight
from spatewatch.jobs.upkeep import RainSeries, RegionalMeans, RiskTables, TrackArchive
from spatewatch.plans.upkeep import REFRESH_SINCE
from spatewatch.sources.delivered_csv import parse_rain_files
from spatewatch.sources.tables import read_table
from tests.support import assert_same_rows, run_plan_sql, collect_sorted_tuples


def is_late(arrival_col="received_at"):
    return F.col(arrival_col) >= midnight(REFRESH_SINCE)


def test_rain_file_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    parsed_df = parse_rain_files(read_table(spark, odd_dir, "rain_files"))
    series = RainSeries(spark, str(tmp_path))
    series.merge(parsed_df)
    series.merge(read_table(spark, odd_dir, "daily_rain"))
    quarantined = collect_sorted_tuples(series.quarantine.read(), "obs_date")
    series.merge(parsed_df)
    assert_same_rows(series.days.read(), run_plan_sql(odd_dir, "daily_rain_upsert"))
    assert {("2024-02-30",), ("2024-1-5",), (None,)} <= set(quarantined)
    assert collect_sorted_tuples(series.quarantine.read(), "obs_date") == quarantined


def test_older_track_records_do_not_overwrite_newer_ones(spark, odd_dir, tmp_path):
    tracks = read_table(spark, odd_dir, "storm_tracks")
    archive = TrackArchive(spark, str(tmp_path))
    for predicate in (is_late(), ~is_late(), ~is_late()):
        archive.merge(tracks.filter(predicate))
    assert_same_rows(
        archive.points.read(), run_plan_sql(odd_dir, "track_archive_merge")
    )


def test_regional_means_refresh_is_idempotent(spark, odd_dir, tmp_path):
    cells = read_table(spark, odd_dir, "rain_cells")
    means = RegionalMeans(
        spark, str(tmp_path), read_table(spark, odd_dir, "watch_regions")
    )
    means.store(cells.filter(~is_late()))
    means.refresh(cells, REFRESH_SINCE)
    means.refresh(cells, REFRESH_SINCE)
    assert_same_rows(
        means.changes(REFRESH_SINCE), run_plan_sql(odd_dir, "areal_mean_refresh")
    )


def test_next_merge_recovers_from_crash_between_daily_and_monthly_writes(
    spark, odd_dir, tmp_path
):
    predictions = read_table(spark, odd_dir, "risk_scores")
    interrupted = RiskTables(spark, str(tmp_path))
    interrupted.merge(predictions.filter(~is_late("issued_at")))
    interrupted.merge_days(predictions.filter(is_late("issued_at")))

    restarted = RiskTables(spark, str(tmp_path))
    restarted.merge(predictions.filter("obs_date = '2024-07-15'"))
    assert_same_rows(
        restarted.monthly.read(), run_plan_sql(odd_dir, "monthly_risk_refresh")
    )
