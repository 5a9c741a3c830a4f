"""Incrementally maintained tables that handle late-arriving and corrected rows.

Every merge keeps the highest-ranked version of each key, so merges are idempotent and
order-independent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.concurrency import run_concurrently
from spatewatch.functions.numbers import finite_or_null
from spatewatch.functions.periods import midnight
from spatewatch.limits import broadcast_if_small
from spatewatch.operators.grid import (
    CELL_KEY,
    REGION_TIME_KEY,
    build_rain_index,
    match_cells_to_regions,
)
from spatewatch.operators.rainfall import (
    RAIN_DEDUP_ORDER,
    REGION_DAY_KEY,
    current_rain,
    parse_rain_deliveries,
    filter_invalid_dates,
)
from spatewatch.operators.reports import monthly_rollup
from spatewatch.operators.storms import get_points_with_storm_id
from spatewatch.operators.versions import latest
from spatewatch.sources.tables import SCHEMAS
from spatewatch.storage.dated_table import DatePartitionedTable
from spatewatch.storage.scratch import materialize


def get_rain_quarantine_table(
    spark: SparkSession, table_dir: str
) -> DatePartitionedTable:
    """Return the quarantine table for rainfall records without a valid date."""
    return DatePartitionedTable(
        spark, f"{table_dir}/quarantine", SCHEMAS["daily_rain"], "received_at", "year"
    )


class RainSeries:
    """Latest rainfall per region and day, partitioned by year to match the source files."""

    SCHEMA = (
        "region_id bigint, obs_date date, rainfall_mm double, received_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.days = DatePartitionedTable(
            spark, f"{table_dir}/days", self.SCHEMA, "obs_date", "year"
        )
        self.quarantine = get_rain_quarantine_table(spark, table_dir)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert daily rainfall and quarantine rows without a valid date."""
        run_concurrently(
            deliveries.sparkSession,
            [
                lambda: self.days.merge(
                    parse_rain_deliveries(deliveries), current_rain
                ),
                lambda: self.quarantine.merge(
                    filter_invalid_dates(deliveries), lambda df: df.distinct()
                ),
            ],
        )


class TrackArchive:
    """Latest version of each storm track point."""

    SCHEMA = """
        sid string, iso_time timestamp_ntz, lat double, lon double, wind double,
        pressure double, is_main boolean, received_at timestamp_ntz"""

    # Keep the most recently received row. On ties, prefer a main track over a provisional one.
    RANKING = ("received_at", "is_main", "wind", "pressure", "lat", "lon")

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.points = DatePartitionedTable(
            spark, f"{table_dir}/points", self.SCHEMA, "iso_time", "year"
        )

    def merge(self, tracks: DataFrame) -> None:
        """Upsert track archive records. Missing readings stay null."""
        is_main = F.col("track_type").eqNullSafe("main")
        self.points.merge(
            get_points_with_storm_id(tracks).withColumn("is_main", is_main),
            lambda versions: latest(versions, ["sid", "iso_time"], self.RANKING),
        )


class RegionalMeans:
    """Mean rainfall per region and time step, computed from the latest version of each cell."""

    SCHEMA = """
        region_id bigint, obs_time timestamp_ntz, rainfall_mm double, n_values bigint,
        first_received timestamp_ntz, last_received timestamp_ntz"""

    def __init__(self, spark: SparkSession, table_dir: str, regions: DataFrame) -> None:
        self.means = DatePartitionedTable(
            spark, f"{table_dir}/means", self.SCHEMA, "obs_time"
        )
        self._index = build_rain_index(regions)

    def store(self, cells: DataFrame) -> None:
        """Compute and upsert the regional means for all given cells."""
        self._upsert(match_cells_to_regions(cells, self._index))

    def refresh(self, cells: DataFrame, since: date) -> None:
        """Given all cells, recompute only means affected by those received from ``since`` on."""
        matched = match_cells_to_regions(cells, self._index)
        changed_keys = matched.filter(F.col("received_at") >= midnight(since)).select(
            *REGION_TIME_KEY
        )
        changed_keys = materialize(changed_keys.distinct(), "touched-steps")
        n_changed, min_date = changed_keys.agg(
            F.count("*"), F.to_date(F.min("obs_time"))
        ).first()
        if n_changed:
            recent = matched.filter(F.col("obs_time") >= midnight(min_date))
            changed_keys = broadcast_if_small(changed_keys, n_changed)
            self._upsert(recent.join(changed_keys, REGION_TIME_KEY, "left_semi"))

    def changes(self, since: date) -> DataFrame:
        """Return the stored means with their change type (``outcome``) since the given date."""
        outcome = (
            F.when(F.col("last_received") < midnight(since), "kept")
            .when(F.col("first_received") >= midnight(since), "inserted")
            .otherwise("updated")
        )
        stored = self.means.read()
        return stored.select(
            *REGION_TIME_KEY, "rainfall_mm", "n_values", outcome.alias("outcome")
        )

    def _upsert(self, matched: DataFrame) -> None:
        first_received = F.min("received_at").alias("first_received")
        latest_cells = latest(
            matched, [*REGION_TIME_KEY, *CELL_KEY], RAIN_DEDUP_ORDER, first_received
        )
        means = latest_cells.groupBy(*REGION_TIME_KEY).agg(
            F.avg("rainfall_mm").alias("rainfall_mm"),
            F.count("rainfall_mm").alias("n_values"),
            F.min("first_received").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        self.means.upsert(means, REGION_TIME_KEY)


class RiskTables:
    """Latest prediction per region and day, with a monthly rollup."""

    DAILY_SCHEMA = """
        region_id bigint, obs_date date, rainfall_mm double, cyclone_flag int,
        flood_prob double, cyclone_prob double, issued_at timestamp_ntz"""
    MONTHLY_SCHEMA = """
        region_id bigint, month_start date, n_days bigint, rainfall_mm double, flood_prob double,
        cyclone_prob double, cyclone_days bigint, issued_at timestamp_ntz"""

    # Keep the most recently issued prediction. On ties between reruns, prefer the higher risk.
    RANKING = ("issued_at", "flood_prob", "cyclone_prob", "rainfall_mm", "cyclone_flag")

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.daily = DatePartitionedTable(
            spark, f"{table_dir}/daily", self.DAILY_SCHEMA, "obs_date"
        )
        self.monthly = DatePartitionedTable(
            spark, f"{table_dir}/monthly", self.MONTHLY_SCHEMA, "month_start"
        )

    def merge(self, predictions: DataFrame) -> None:
        """Upsert predictions, then refresh the rollup for the affected months."""
        self.merge_days(predictions)
        self.roll_up()

    def merge_days(self, predictions: DataFrame) -> None:
        """Upsert predictions into the daily table, the first of the two writes in ``merge``."""
        finite_columns = {
            name: finite_or_null(name)
            for name in ("rainfall_mm", "flood_prob", "cyclone_prob")
        }
        self.daily.merge(
            predictions.withColumns(finite_columns),
            lambda versions: latest(versions, REGION_DAY_KEY, self.RANKING),
        )

    def roll_up(self) -> None:
        """Rebuild the months whose daily rows have changed since the last rollup.

        The monthly table records the daily table version it was built from, so this also
        recovers from a failure between the two writes.
        """
        version, months = self.daily.changed_since(max(0, self.monthly.last_batch()))
        rolled_up = monthly_rollup(
            self.daily.read(months),
            F.count("*").alias("n_days"),
            F.max("issued_at").alias("issued_at"),
        )
        self.monthly.rewrite(months, lambda existing: rolled_up, batch=version)
