"""Tests for alert delivery without network access. The endpoint and topics are fake."""

import time
from datetime import date
from threading import Event, active_count
from unittest.mock import Mock
from uuid import uuid4

import pytest

from spatewatch.jobs import delivery
from spatewatch.jobs.delivery import (
    with_delivery_columns,
    deliver_alerts,
    send_pending_alerts,
)
from spatewatch.operators.alerts import get_alert_days
from spatewatch.sources import alert_sink
from spatewatch.sources.send_pool import SendPool
from spatewatch.storage.dated_table import DatePartitionedTable
from spatewatch.storage.merged_table import MergeOnReadTable
from tests.support import make_df, collect_sorted_tuples

TOPICS = {1: " works ", 2: "refuses", 3: "hangs"}


def test_logs_failures_and_retries_only_failed_alerts(spark, tmp_path, caplog):
    regions_df = make_df(spark, TOPICS.items(), "region_id bigint, alert_topic string")
    high_risk_rows = [
        {"region_id": r, "obs_date": date(2024, 7, 1), "flood_prob": 0.8}
        for r in TOPICS
    ]
    predictions_df = make_df(spark, high_risk_rows * 2, "risk_scores")
    received_dir = tmp_path / "received"
    log_dir = str(tmp_path / "log")
    received_dir.mkdir()

    def working_sender(topic, message, alert_id):
        (received_dir / f"{topic}.{uuid4().hex}").write_bytes(message)

    def faulty_sender(topic, message, alert_id):
        if topic == "refuses":
            raise ConnectionError("refused")
        if topic == "hangs":
            time.sleep(600)
        working_sender(topic, message, alert_id)

    log_df = deliver_alerts(
        predictions_df, regions_df, log_dir, faulty_sender, timeout=1
    )
    assert collect_sorted_tuples(log_df, "region_id", "status", "error") == [
        (1, "sent", None),
        (2, "failed", "ConnectionError: refused"),
        (3, "failed", "no answer within 1 s"),
    ]
    assert "2 of 3 alerts failed" in caplog.text

    log_df = deliver_alerts(predictions_df, regions_df, log_dir, working_sender)
    expected = [(f"{region}:2024-07-01:flood", "sent") for region in TOPICS]
    assert collect_sorted_tuples(log_df, "alert_id", "status") == expected
    assert sorted(file.stem for file in received_dir.iterdir()) == [
        "hangs",
        "refuses",
        "works",
    ]
    messages = {file.read_bytes().decode("utf-8") for file in received_dir.iterdir()}
    assert messages == {"⚠️ Flood Risk High on 2024-07-01 — Probability: 0.80"}


def test_restart_after_crash_resends_at_most_one_batch(spark, tmp_path, monkeypatch):
    high_risk_rows = [
        {"region_id": r, "obs_date": date(2024, 7, 1), "flood_prob": 0.8}
        for r in range(90)
    ]
    alerts_df = with_delivery_columns(
        get_alert_days(make_df(spark, high_risk_rows, "risk_scores")), None
    )
    received_dir = tmp_path / "received"
    log_dir = str(tmp_path / "log")
    original_upsert = MergeOnReadTable.upsert
    received_dir.mkdir()

    def sender(topic, message, alert_id):
        (received_dir / f"{alert_id}.{uuid4().hex}").touch()

    def fail_on_second_batch(table, rows, batch):
        if batch == 1:
            raise OSError(f"power cut with {rows.count()} unlogged")
        original_upsert(table, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ) as exc_info:
        patch.setattr(MergeOnReadTable, "upsert", fail_on_second_batch)
        send_pending_alerts(alerts_df, log_dir, sender, portion_size=30)
    assert (
        collect_sorted_tuples(send_pending_alerts(alerts_df, log_dir, sender), "status")
        == [("sent",)] * 90
    )
    n_duplicates = len(list(received_dir.iterdir())) - 90
    assert 0 < n_duplicates < 45 and f"with {n_duplicates} unlogged" in str(
        exc_info.value
    )


def test_hanging_topic_uses_one_thread_and_does_not_block_others():
    release_event, sent_at = Event(), []

    def sender(topic, message, alert_id):
        if topic == "hangs":
            release_event.wait()
        sent_at.append(time.monotonic())

    initial_thread_count = active_count()
    start = time.monotonic()
    pool = SendPool(sender, timeout=2, n_threads=2)
    errors = pool.send_all([("hangs", b"", "1"), ("works", b"", "2")] * 200)
    assert errors[1::2] == [None] * 200 and max(sent_at) - start < 2
    assert errors[0] == "no answer within 2 s" and "not tried" in errors[2]
    assert pool.send_all([("hangs", b"", "3"), (None, b"", "4")]) == [errors[2], None]
    assert active_count() <= initial_thread_count + 2
    release_event.set()
    pool.close()


def test_http_sender_posts_to_url_encoded_topic(monkeypatch):
    monkeypatch.setattr(alert_sink, "urlopen", Mock())
    alert_sink.HttpSender("https://alerts.invalid/", timeout=3)(
        "../a b", b"text", "id-1"
    )
    (request,), kwargs = alert_sink.urlopen.call_args
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://alerts.invalid/..%2Fa%20b",
    )
    assert (request.data, request.headers["Idempotency-key"]) == (b"text", "id-1")
    assert kwargs == {"timeout": 3}
    with pytest.raises(ValueError, match="no alert topic"):
        alert_sink.HttpSender("https://alerts.invalid")(None, b"text", "id-2")


def test_large_backlog_is_fully_sent_with_bounded_batch_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delivery, "ALERTS_PER_PORTION", 10)
    high_risk_rows = [
        {"region_id": r, "obs_date": date(2024, 7, 1), "flood_prob": 0.8}
        for r in range(120)
    ]
    alerts_df = with_delivery_columns(
        get_alert_days(make_df(spark, high_risk_rows, "risk_scores")), None
    )
    log_df = send_pending_alerts(alerts_df, str(tmp_path), lambda *args: None)
    assert collect_sorted_tuples(log_df, "region_id", "status") == [
        (region, "sent") for region in range(120)
    ]
    assert (
        DatePartitionedTable(
            spark, str(tmp_path), delivery.LOG_SCHEMA, "obs_date"
        ).last_batch()
        == 7
    )
