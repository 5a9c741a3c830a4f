"""Test streaming jobs with out-of-order input, mid-batch failures and restarts."""

import os
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spatewatch.sources.tables import read_regions, read_table, table_path
from spatewatch.storage.commits import CommitLog
from spatewatch.streaming.feeds import read_feed, replay_table
from spatewatch.streaming.grid import ArealMeanStream
from spatewatch.streaming.rainfall import TrailingSumStream
from spatewatch.streaming.risk import AlertStream, MonthlyRiskStream
from spatewatch.streaming.storms import PassageStream, StormRainStream
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql,
    run_plan_sql,
    collect_sorted_tuples,
)


def write_feed_batches(spark, data_dir, table, batches):
    """Write one file per batch and return a streaming DataFrame that reads them in order."""
    feed_dir = table_path(data_dir, table)
    os.makedirs(feed_dir)
    for batch_number, rows in enumerate(batches, start=1):
        pq.write_table(
            make_arrow_table(rows, table), f"{feed_dir}/{batch_number}.parquet"
        )
        os.utime(f"{feed_dir}/{batch_number}.parquet", (batch_number, batch_number))
    return read_feed(spark, feed_dir, table, files_per_batch=1)


def run_with_failure_and_restart(spark, data_dir, monkeypatch, job_factory):
    """Stream shuffled edge-case rows, fail after the second batch's first commit, then restart."""
    job = job_factory()
    feeds = []
    for table in job.feeds:
        rows = generate_edge_case_tables()[table]
        random.Random(5).shuffle(rows)
        feeds.append(
            write_feed_batches(
                spark, data_dir, table, [rows[0::3], rows[1::3], rows[2::3]]
            )
        )
    original_append = CommitLog.append
    original_apply = job.apply

    def commit_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch:

        def apply_with_injected_failure(batch, batch_id):
            if batch_id == 1:
                patch.setattr(CommitLog, "append", commit_then_fail)
            original_apply(batch, batch_id)

        patch.setattr(job, "apply", apply_with_injected_failure)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up(*feeds)
    restarted_job = job_factory()
    restarted_job.catch_up(*feeds)
    return restarted_job


def test_monthly_risk_recovers_after_failure(spark, odd_dir, tmp_path, monkeypatch):
    job = run_with_failure_and_restart(
        spark, tmp_path, monkeypatch, lambda: MonthlyRiskStream(spark, tmp_path)
    )
    assert_same_rows(job.result(), run_plan_sql(odd_dir, "stream_monthly_risk"))


def test_trailing_sums_recover_and_quarantine_rows_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = run_with_failure_and_restart(
        spark, tmp_path, monkeypatch, lambda: TrailingSumStream(spark, tmp_path)
    )
    assert_same_rows(job.result(), run_plan_sql(odd_dir, "stream_flood_features"))
    bad_date_counts = run_plan_sql(odd_dir, "series_quality_audit")[
        "bad_dates"
    ].to_pylist()
    assert job.quarantine.read().count() == sum(bad_date_counts)


def test_alerts_are_emitted_exactly_once_across_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = run_with_failure_and_restart(
        spark, tmp_path, monkeypatch, lambda: AlertStream(spark, tmp_path)
    )
    candidates_sql = """
        SELECT region_id, obs_date, hazard, probability, issued_at
        FROM risk_scores
        UNPIVOT (probability FOR hazard IN (flood_prob AS flood, cyclone_prob AS cyclone))
        WHERE isfinite(probability) AND probability > 0.7"""
    candidates = {
        tuple(row.values()) for row in run_sql(odd_dir, candidates_sql).to_pylist()
    }
    alerts = collect_sorted_tuples(job.result())
    assert [alert[:3] for alert in alerts] == sorted({row[:3] for row in candidates})
    assert set(alerts) <= candidates


def test_first_alert_is_not_overwritten_by_later_scores(spark, tmp_path):
    base_row = {
        "region_id": 1,
        "obs_date": date(2024, 7, 1),
        "issued_at": datetime(2024, 7, 1),
    }
    batches = [
        [{**base_row, "flood_prob": probability}] for probability in (0.8, 0.9, 0.1)
    ]
    feed = write_feed_batches(spark, tmp_path, "risk_scores", batches)
    assert collect_sorted_tuples(
        AlertStream(spark, tmp_path).catch_up(feed), "probability"
    ) == [(0.8,)]


def test_late_row_updates_trailing_sums_across_multi_month_gaps(spark, tmp_path):
    rows = [
        (
            1,
            str(date(2020, 1, 1) + timedelta(days=50 * n)),
            float(2**n),
            datetime(2024, 1, 1),
        )
        for n in range(25)
    ]
    write_feed_batches(
        spark, tmp_path, "daily_rain", [rows[:12] + rows[13:], [], [rows[12]]]
    )
    job = TrailingSumStream(spark, tmp_path)
    result = job.catch_up(replay_table(spark, str(tmp_path), "daily_rain"))
    assert_same_rows(result, run_plan_sql(tmp_path, "stream_flood_features"))
    assert len(job.days.versions.changed_since(1)[1]) == 10


def test_late_row_writes_only_affected_rows(spark, tmp_path):
    july_rows = [
        (region, f"2024-07-{day:02d}", 1.0, datetime(2024, 8, 1))
        for region in range(1, 21)
        for day in range(1, 32)
    ]
    late_row = (1, "2024-07-05", 9.0, datetime(2024, 9, 1))
    rain = write_feed_batches(spark, tmp_path, "daily_rain", [july_rows, [late_row]])
    sums_job = TrailingSumStream(spark, tmp_path / "sums")
    assert sums_job.catch_up(rain).filter("rain10d > 10").count() == 10
    assert sums_job.days.versions.read().count() == len(july_rows) + 10

    point = {
        "iso_time": "2024-07-09 06:00:00",
        "lat": "15",
        "lon": "75",
        "wmo_wind": "40",
    }
    tracks = write_feed_batches(spark, tmp_path, "storm_tracks", [[], [point]])
    join_job = StormRainStream(spark, tmp_path / "joined", read_regions(spark, None))
    assert collect_sorted_tuples(
        join_job.catch_up(rain, tracks).filter("rainfall_mm > 1 OR cyclone_flag = 1")
    ) == [
        (1, date(2024, 7, 5), 9.0, 0, 0.0, 1013.0),
        (1, date(2024, 7, 9), 1.0, 1, 40.0, 1013.0),
    ]
    assert join_job.days.versions.read().count() == len(july_rows) + 2
    assert not any(
        job.days.versions.superseded_folders() for job in (sums_job, join_job)
    )


def test_late_track_point_merges_passages_across_year_boundary(spark, tmp_path):
    def make_point(time, wind):
        return {"iso_time": time, "lat": "15", "lon": "75", "wmo_wind": wind}

    initial_points = [
        make_point("2023-12-30 06:00:00", "30"),
        make_point("2024-01-01 06:00:00", "50"),
        make_point("2024-01-02 06:00:01", " "),
    ]
    batches = [initial_points, [make_point("2023-12-31 06:00:00", "40")]]
    job = PassageStream(spark, tmp_path, read_regions(spark, None))
    assert collect_sorted_tuples(
        job.catch_up(write_feed_batches(spark, tmp_path, "storm_tracks", batches))
    ) == [
        (1, datetime(2023, 12, 30, 6), datetime(2024, 1, 1, 6), 3, 50),
        (1, datetime(2024, 1, 2, 6, 0, 1), datetime(2024, 1, 2, 6, 0, 1), 1, 0),
    ]
