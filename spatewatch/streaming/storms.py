"""Streaming jobs that consume the live storm feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spatewatch.functions.numbers import indicator
from spatewatch.operators.rainfall import (
    RAIN_DEDUP_ORDER,
    REGION_DAY_KEY,
    parse_rain_deliveries,
)
from spatewatch.operators.storms import (
    clean_points,
    build_track_index,
    with_calm_defaults,
)
from spatewatch.operators.versions import latest
from spatewatch.storage.dated_table import DatePartitionedTable
from spatewatch.storage.merged_table import MergeOnReadTable
from spatewatch.storage.scratch import materialize
from spatewatch.streaming.table_stream import TableStream

READING_COLUMNS = ("wind", "pressure")

# A gap longer than this between consecutive track points ends a passage.
SESSION_GAP = "INTERVAL 24 HOURS"


class StormRainStream(TableStream):
    """Joins the rainfall and storm feeds by region and day, regardless of arrival order.

    A stream-stream outer join requires a watermark and would drop late rows, so the feeds are
    unioned instead. Each batch appends daily values from either feed without reading the
    table, and the two sides are merged on read or during compaction.
    """

    feeds = ("daily_rain", "storm_tracks")

    SCHEMA = """
        region_id bigint, obs_date date, rainfall_mm double, received_at timestamp_ntz,
        wind double, pressure double"""

    def __init__(self, spark: SparkSession, folder: str, regions: DataFrame) -> None:
        super().__init__(spark, folder)
        self.days = MergeOnReadTable(
            spark,
            f"{folder}/days",
            self.SCHEMA,
            "obs_date",
            _merge_rain_and_storm_versions,
        )
        self._index = build_track_index(regions)

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        deliveries, tracks = feeds
        readings = self._index.match(clean_points(tracks)).select(
            "region_id", F.to_date("iso_time").alias("obs_date"), "wind", "pressure"
        )
        return parse_rain_deliveries(deliveries).unionByName(
            readings, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch)

    def result(self) -> DataFrame:
        cyclone_flag = indicator(F.col("wind").isNotNull()).alias("cyclone_flag")
        daily_rain = self.days.read().filter(F.col("received_at").isNotNull())
        return with_calm_defaults(
            daily_rain.select(
                *REGION_DAY_KEY, "rainfall_mm", cyclone_flag, *READING_COLUMNS
            )
        )


class PassageStream(TableStream):
    """Sessionizes each region's storm activity into passages. A late point can merge two passages.

    Passages are merged as intervals, so the raw points need not be stored. The table is
    partitioned by end year, so a batch skips partitions that precede its points.
    """

    feeds = ("storm_tracks",)

    SCHEMA = """
        region_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, n_points bigint,
        peak_wind double"""

    def __init__(self, spark: SparkSession, folder: str, regions: DataFrame) -> None:
        super().__init__(spark, folder)
        self.passages = DatePartitionedTable(
            spark, f"{folder}/passages", self.SCHEMA, "last_time", "year"
        )
        self._index = build_track_index(regions)

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        (tracks,) = feeds
        return self._index.match(clean_points(tracks)).selectExpr(
            "region_id",
            "iso_time AS first_time",
            "iso_time AS last_time",
            "1 AS n_points",
            "wind AS peak_wind",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.passages.last_batch():
            return
        # Same-day points always share a passage, so pre-aggregate to one row per region and day.
        new_intervals = materialize(
            _merge_intervals(batch, F.to_date("first_time")), "storm-spells"
        )
        gap = F.expr(SESSION_GAP)
        bounds = new_intervals.groupBy("region_id").agg(
            (F.min("first_time") - gap).alias("opens"),
            (F.max("last_time") + gap).alias("closes"),
        )
        years = self.passages.periods_of(
            bounds.select(F.col("opens").alias("last_time"))
        )
        if not years:
            return
        overlapping = materialize(
            self.passages.read(
                year for year in self.passages.periods() if year >= years[0]
            )
            .join(bounds, "region_id")
            .filter("last_time >= opens AND first_time <= closes")
            .drop("opens", "closes"),
            "reached-passages",
        )
        intervals = overlapping.unionByName(new_intervals)

        def replace_overlapping(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(
                overlapping, ["region_id", "first_time"], "left_anti"
            )
            return unchanged.unionByName(_sessionize_passages(intervals))

        self.passages.rewrite(
            self.passages.periods_of(intervals), replace_overlapping, batch_id
        )

    def result(self) -> DataFrame:
        return self.passages.read()


def _merge_rain_and_storm_versions(versions: DataFrame) -> DataFrame:
    max_readings = [F.max(name).alias(name) for name in READING_COLUMNS]
    return latest(versions, REGION_DAY_KEY, RAIN_DEDUP_ORDER, *max_readings)


def _sessionize_passages(intervals: DataFrame) -> DataFrame:
    window = Window.partitionBy("region_id").orderBy("first_time", "last_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = indicator(F.col("first_time") > previous_end + F.expr(SESSION_GAP))
    flagged = intervals.withColumn("after_lull", is_new_session)
    sessionized = flagged.withColumn("passage", F.sum("after_lull").over(window))
    return _merge_intervals(sessionized, F.col("passage"))


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    merged = intervals.groupBy("region_id", group_key.alias("key")).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("n_points").alias("n_points"),
        F.max("peak_wind").alias("peak_wind"),
    )
    return merged.drop("key")
