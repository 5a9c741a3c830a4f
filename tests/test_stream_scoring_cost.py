"""Test that risk scoring avoids redundant computation, using synthetic data."""

from dataclasses import replace
from datetime import datetime
from spatewatch.streaming.rainfall import TrailingSumStream
from tests.support import make_df, settings, collect_sorted_tuples


def test_batch_does_not_merge_updated_days_twice(spark, tmp_path, monkeypatch):
    versions = [(1, "2024-07-01", float(day), datetime(2024, 7, day)) for day in (2, 3)]
    job = TrailingSumStream(spark, tmp_path)
    monkeypatch.setattr(job.days, "_resolve", None)
    job.apply(make_df(spark, versions, "daily_rain"), 0)
    assert collect_sorted_tuples(job.days.versions.read(), "rain7d") == [(3.0,)]
