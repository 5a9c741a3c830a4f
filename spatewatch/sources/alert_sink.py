"""Send alerts from the executors using a caller-supplied sender."""

import logging
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spatewatch.limits import get_parallelism
from spatewatch.sources.send_pool import Sender, SendPool
from spatewatch.storage.scratch import materialize

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 10.0


@dataclass(frozen=True)
class HttpSender:
    """POSTs each message to ``<base_url>/<topic>``, with the alert ID as the idempotency key."""

    base_url: str
    fallback_topic: str | None = None
    timeout: float = TIMEOUT_SECONDS

    def __call__(self, topic: str | None, message: bytes, alert_id: str) -> None:
        path = quote(_require_topic(topic or self.fallback_topic), safe="")
        headers = {
            "Content-Type": "text/plain; charset=utf-8",
            "Idempotency-Key": alert_id,
        }
        request = Request(f"{self.base_url.rstrip('/')}/{path}", message, headers)
        urlopen(request, timeout=self.timeout).close()


def dry_run_sender(topic: str | None, message: bytes, alert_id: str) -> None:
    """Validate that the alert has a topic, without making a network call."""
    _require_topic(topic)


def send_alerts(
    alerts: DataFrame, sender: Sender, timeout: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Send each row's ``message`` to its ``topic``, and add ``status`` and ``error`` columns.

    A send that raises or times out is marked 'failed' and does not fail the job. Results are
    materialized eagerly, so later actions never resend. A task retry can send duplicates;
    receivers can deduplicate on ``alert_id``.
    """
    schema = StructType([*alerts.schema, StructField("error", StringType())])
    attempts = alerts.repartition(get_parallelism(alerts.sparkSession)).mapInArrow(
        partial(_send_batches, sender=sender, timeout=timeout), schema
    )
    status = F.when(F.col("error").isNull(), "sent").otherwise("failed")
    results = materialize(attempts.withColumn("status", status), "send-outcomes")
    n_total, n_failed, error = results.agg(
        F.count("*"), F.count("error"), F.min("error")
    ).first()
    if n_failed:
        log.warning(
            "%d of %d alerts failed, for example with %s", n_failed, n_total, error
        )
    else:
        log.info("Sent %d alerts", n_total)
    return results


def _require_topic(topic: str | None) -> str:
    if topic is None:
        raise ValueError("the region has no alert topic")
    return topic


def _send_batches(
    batches: Iterator[pa.RecordBatch], sender: Sender, timeout: float
) -> Iterator[pa.RecordBatch]:
    with closing(SendPool(sender, timeout)) as pool:
        for batch in batches:
            fields = (
                batch["topic"],
                batch["message"].cast(pa.binary()),
                batch["alert_id"],
            )
            errors = pool.send_all(list(zip(*(field.to_pylist() for field in fields))))
            yield batch.append_column("error", pa.array(errors, pa.string()))
