"""Deliver alerts to each region's topic."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatewatch.functions.parsing import trimmed
from spatewatch.operators.alerts import ALERT_KEY, get_alert_days, with_messages
from spatewatch.operators.versions import latest
from spatewatch.sources.alert_sink import TIMEOUT_SECONDS, Sender, send_alerts
from spatewatch.storage.merged_table import MergeOnReadTable
from spatewatch.storage.scratch import materialize, scratch_folder, scratch_scope

LOG_SCHEMA = """
    region_id bigint, obs_date date, hazard string, alert_id string, topic string,
    message string, status string, error string, attempt bigint"""

# Deduplication order: keep the latest attempt, preferring a 'sent' record within that attempt.
LOG_ORDER_COLUMNS = ("attempt", "status", "message", "error", "topic", "alert_id")

# Target number of alerts per batch. Delivery results are logged once per batch.
ALERTS_PER_PORTION = 50_000

# Each batch runs several Spark jobs and brings the log closer to compaction, so beyond this
# limit the batch size grows instead of the batch count.
MAX_BATCHES = 8


def with_delivery_columns(risk_df: DataFrame, regions: DataFrame | None) -> DataFrame:
    """Add each alert's ``message``, a stable ``alert_id`` and its region's ``topic``, if any."""
    alerts = with_messages(risk_df).withColumn("alert_id", F.concat_ws(":", *ALERT_KEY))
    if regions is None:
        return alerts.withColumn("topic", F.lit(None).cast("string"))
    topics = regions.select("region_id", trimmed("alert_topic").alias("topic"))
    return alerts.join(topics, "region_id", "left")


def deliver_alerts(
    predictions: DataFrame,
    regions: DataFrame,
    log_dir: str,
    sender: Sender,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Send one alert per region, day and hazard at high risk, and return the delivery log."""
    return send_pending_alerts(
        with_delivery_columns(get_alert_days(predictions), regions),
        log_dir,
        sender,
        timeout,
    )


def send_pending_alerts(
    alerts: DataFrame,
    log_dir: str,
    sender: Sender,
    timeout: float = TIMEOUT_SECONDS,
    portion_size: int | None = None,
) -> DataFrame:
    """Send alerts (with delivery columns) that are not yet logged as sent, and return the log.

    Each batch is logged before the next is sent, so a rerun retries failures, sends new alerts
    and resends at most one batch after an interruption. Unless ``portion_size`` sets the batch
    size, the number of batches is capped at ``MAX_BATCHES``.
    """
    spark = alerts.sparkSession
    delivery_log = MergeOnReadTable(
        spark,
        log_dir,
        LOG_SCHEMA,
        "obs_date",
        lambda df: latest(df, ALERT_KEY, LOG_ORDER_COLUMNS),
    )
    attempts = delivery_log.versions
    pending_df = materialize(alerts, "alerts")
    if not attempts.is_empty():
        sent_df = attempts.read(attempts.periods_of(pending_df)).filter(
            F.col("status") == "sent"
        )
        pending_df = materialize(
            pending_df.join(sent_df, ALERT_KEY, "left_anti"), "alerts-due"
        )

    num_batches = math.ceil(pending_df.count() / (portion_size or ALERTS_PER_PORTION))
    for batch_df in _split_into_batches(
        pending_df, num_batches if portion_size else min(num_batches, MAX_BATCHES)
    ):
        with scratch_scope(spark):
            attempt = attempts.last_batch() + 1
            results_df = send_alerts(batch_df, sender, timeout)
            delivery_log.upsert(
                results_df.withColumn("attempt", F.lit(attempt)), attempt
            )
    return delivery_log.read().drop("attempt")


def _split_into_batches(alerts: DataFrame, num_batches: int) -> list[DataFrame]:
    """Hash-partition the alerts into batches, each stored in its own files."""
    if num_batches <= 1:
        return [alerts] * num_batches
    partitioned_df = alerts.withColumn(
        "portion", F.pmod(F.hash("alert_id"), num_batches)
    )
    staging_dir = scratch_folder(alerts.sparkSession, "portions")
    partitioned_df.write.partitionBy("portion").parquet(staging_dir)
    partitioned_df = alerts.sparkSession.read.schema(partitioned_df.schema).parquet(
        staging_dir
    )
    return [
        partitioned_df.filter(F.col("portion") == batch_index).drop("portion")
        for batch_index in range(num_batches)
    ]
