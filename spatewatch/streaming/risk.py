"""Streaming jobs that consume daily risk predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.functions.hazards import is_high
from spatewatch.functions.periods import month_start
from spatewatch.operators.alerts import ALERT_KEY, filter_high_risk
from spatewatch.operators.rainfall import REGION_DAY_KEY
from spatewatch.operators.reports import unpivot_hazards
from spatewatch.storage.dated_table import DatePartitionedTable
from spatewatch.streaming.table_stream import TableStream


class AlertStream(TableStream):
    """Appends an alert to the outbox for the first high-risk score per region, day and hazard.

    Alerts are deduplicated against the outbox, so reruns and batch retries are idempotent.
    """

    feeds = ("risk_scores",)

    SCHEMA = """
        region_id bigint, obs_date date, hazard string, probability double,
        issued_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.outbox = DatePartitionedTable(
            spark, f"{folder}/outbox", self.SCHEMA, "obs_date"
        )

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        (predictions,) = feeds
        return filter_high_risk(predictions, "issued_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        first_issued = F.min(F.struct("issued_at", "probability")).alias("first")
        new_alerts = (
            self.outbox.unseen(batch, ALERT_KEY).groupBy(*ALERT_KEY).agg(first_issued)
        )
        self.outbox.append(new_alerts.select(*ALERT_KEY, "first.*"))

    def result(self) -> DataFrame:
        return self.outbox.read()


class MonthlyRiskStream(TableStream):
    """Maintains monthly risk aggregates. Spark's state store holds one small row per key."""

    feeds = ("risk_scores",)
    output_mode = "update"

    KEY = ("region_id", "month_start", "hazard")
    SCHEMA = """
        region_id bigint, month_start date, hazard string, n_scores bigint, mean_prob double,
        peak_prob double, n_high bigint"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.months = DatePartitionedTable(
            spark, f"{folder}/months", self.SCHEMA, "month_start"
        )

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        (predictions,) = feeds
        scores = unpivot_hazards(predictions, *REGION_DAY_KEY)
        return (
            scores.withColumn("month_start", month_start("obs_date"))
            .groupBy(*self.KEY)
            .agg(
                F.count("probability").alias("n_scores"),
                F.avg("probability").alias("mean_prob"),
                F.max("probability").alias("peak_prob"),
                F.count_if(is_high("probability")).alias("n_high"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.months.upsert(batch, self.KEY)

    def result(self) -> DataFrame:
        return self.months.read()
