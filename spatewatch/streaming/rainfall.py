"""Trailing sums and risk scores from a stream of daily rainfall."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spatewatch.functions.periods import Period, month_start
from spatewatch.jobs.upkeep import get_rain_quarantine_table
from spatewatch.models.classifiers import RiskModels
from spatewatch.operators.rainfall import (
    RAIN_DEDUP_ORDER,
    REGION_DAY_KEY,
    SUM_LOOKBACK,
    parse_rain_deliveries,
    filter_invalid_dates,
    trailing_sums,
    with_season,
)
from spatewatch.operators.storms import global_storm_days, with_storm_readings
from spatewatch.operators.versions import latest
from spatewatch.storage.merged_table import MergeOnReadTable
from spatewatch.storage.scratch import materialize
from spatewatch.streaming.table_stream import TableStream


class TrailingSumStream(TableStream):
    """Maintains daily rainfall and trailing sums. Late data also updates subsequent days' sums.

    Each batch appends only the affected days, versioned by batch ID; reads use the latest revision.
    """

    feeds = ("daily_rain",)

    SCHEMA = """
        region_id bigint, obs_date date, revision bigint, rainfall_mm double,
        received_at timestamp_ntz, rain3d double, rain7d double, rain10d double"""

    # Bitmask of the days received, keyed by region and month start date.
    MONTHS = "region_id bigint, obs_date date, day_bits int"

    def __init__(
        self, spark: SparkSession, folder: str, period: Period | None = None
    ) -> None:
        super().__init__(spark, folder)
        order_columns = StructType.fromDDL(self.SCHEMA).names[len(REGION_DAY_KEY) :]
        keep_latest = partial(latest, keys=REGION_DAY_KEY, ranking=order_columns)
        self.days = MergeOnReadTable(
            spark, f"{folder}/days", self.SCHEMA, "obs_date", keep_latest
        )
        self._months = MergeOnReadTable(
            spark,
            f"{folder}/months",
            self.MONTHS,
            "obs_date",
            _merge_day_bitmasks,
            "year",
        )
        self.quarantine = get_rain_quarantine_table(spark, folder)
        self._period = period

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.quarantine.last_batch():
            self.quarantine.append(filter_invalid_dates(batch), batch_id)
        incoming = parse_rain_deliveries(batch, self._period)
        if not incoming.isEmpty():
            self._months.upsert(_encode_day_bitmasks(incoming))
            revised = self.revised_days(incoming).withColumn(
                "revision", F.lit(batch_id)
            )
            self.days.upsert_resolved(revised)

    def result(self) -> DataFrame:
        return self.days.read().drop("revision", "received_at")

    def revised_days(self, incoming: DataFrame) -> DataFrame:
        """Return one updated row per region and day whose trailing sums include an incoming row."""
        versions = incoming.withColumn("arrived", F.lit(True))
        if not self.days.versions.is_empty():
            existing = self._stored_near(incoming).select(*incoming.columns)
            versions = versions.unionByName(
                existing.withColumn("arrived", F.lit(False))
            )
        window = Window.partitionBy("region_id").orderBy("obs_date")
        is_revised = F.bool_or("arrived").over(window.rowsBetween(-SUM_LOOKBACK, 0))
        return (
            latest(
                versions,
                REGION_DAY_KEY,
                RAIN_DEDUP_ORDER,
                F.bool_or("arrived").alias("arrived"),
            )
            .withColumns({**trailing_sums(window), "revised": is_revised})
            .filter(F.col("revised"))
            .drop("arrived", "revised")
        )

    def _stored_near(self, incoming: DataFrame) -> DataFrame:
        """Read each region's stored months within ``SUM_LOOKBACK`` rows of an incoming row.

        The sums use row-based windows that ignore date gaps, so distance is measured in stored
        days. The monthly counts are enough for this; daily rows of other months are never read.
        """
        incoming_months = _merge_day_bitmasks(
            _encode_day_bitmasks(incoming)
        ).withColumn("arrived", F.lit(True))
        window = Window.partitionBy("region_id").orderBy("obs_date")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, 0)
        following_window = window.rowsBetween(0, Window.unboundedFollowing)
        end = F.col("end")
        start = F.col("end") - F.col("n_days")
        rows_since_arrival = start - F.max(F.when(F.col("arrived"), end)).over(
            preceding_window
        )
        rows_until_arrival = (
            F.min(F.when(F.col("arrived"), start)).over(following_window) - end
        )
        nearby_months = materialize(
            self._months.versions.read()
            .join(incoming_months, "region_id", "left_semi")
            .unionByName(incoming_months, allowMissingColumns=True)
            .groupBy(*REGION_DAY_KEY)
            .agg(
                F.bit_or("day_bits").alias("day_bits"),
                F.max("arrived").alias("arrived"),
            )
            .withColumn("n_days", F.bit_count("day_bits"))
            .withColumn("end", F.sum("n_days").over(preceding_window))
            .withColumn("days_between", F.least(rows_since_arrival, rows_until_arrival))
            .filter(F.col("days_between") < SUM_LOOKBACK)
            .select(*REGION_DAY_KEY),
            "months-near",
        )
        table = self.days.versions
        join_keys = ["region_id", "period"]

        def filter_nearby_months(days: DataFrame) -> DataFrame:
            df = days.select("*", table.period)
            return df.join(nearby_months.toDF(*join_keys), join_keys, "left_semi").drop(
                "period"
            )

        return self.days.read(table.periods_of(nearby_months), filter_nearby_months)


class RiskScoringStream(TrailingSumStream):
    """Scores each incoming day in a period and rescores it when late data changes its sums."""

    SCHEMA = f"""{TrailingSumStream.SCHEMA},
        wind double, pressure double, cyclone_flag int, flood_prob double, cyclone_prob double"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: Period,
        tracks: DataFrame,
        flood_model: str,
        cyclone_model: str,
    ) -> None:
        super().__init__(spark, folder, period)
        self._models = RiskModels.load(spark, flood_model, cyclone_model)
        storm_days = materialize(global_storm_days(tracks, period), "storm-days")
        self._storm_days = F.broadcast(storm_days)

    def revised_days(self, incoming: DataFrame) -> DataFrame:
        days = with_season(super().revised_days(incoming))
        return self._models.score(with_storm_readings(days, self._storm_days))


def _encode_day_bitmasks(days: DataFrame) -> DataFrame:
    day_bit = F.expr("shiftleft(1, dayofmonth(obs_date) - 1)").alias("day_bits")
    return days.select("region_id", month_start("obs_date").alias("obs_date"), day_bit)


def _merge_day_bitmasks(months: DataFrame) -> DataFrame:
    return months.groupBy(*REGION_DAY_KEY).agg(F.bit_or("day_bits").alias("day_bits"))
