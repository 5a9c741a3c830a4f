"""Storm track parsing and aggregation by day and by storm.

*Tracks* are raw archive records with string columns. *Points* are the parsed, typed records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from spatewatch.defaults import CALM_PRESSURE, CALM_WIND
from spatewatch.functions.geo import great_circle_km
from spatewatch.functions.numbers import indicator
from spatewatch.functions.parsing import (
    decimal,
    strict_time,
    trimmed,
    with_parsed_columns,
)
from spatewatch.functions.periods import Period
from spatewatch.operators.boxes import BoxIndex, track_boxes
from spatewatch.operators.groups import SkewAwareGroups
from spatewatch.storage.scratch import prepare_lookup_table

POINT_COLUMNS = ("sid", "iso_time", "lat", "lon", "wind", "pressure")
CALM_DEFAULTS = {
    "wind": CALM_WIND,
    "pressure": CALM_PRESSURE,
    "min_pressure": CALM_PRESSURE,
}

# A gain of this many knots in 24 hours is the usual definition of rapid intensification.
RAPID_INTENSIFICATION_KNOTS = 30.0


def parse_track_points(tracks: DataFrame, period: Period | None = None) -> DataFrame:
    """Parse track records into typed points, dropping those with an invalid timestamp.

    Unparseable numbers become null. Other columns pass through unchanged.
    """
    if period:
        tracks = tracks.filter(period.holds_text("iso_time"))
    position_cols = {
        "iso_time": strict_time("iso_time"),
        "lat": decimal("lat"),
        "lon": decimal("lon"),
    }
    attribute_cols = {
        "sid": trimmed("sid"),
        "basin": trimmed("basin"),
        "wind": decimal("wmo_wind"),
        "pressure": decimal("wmo_pres"),
    }
    valid_points = with_parsed_columns(tracks, position_cols).dropna(subset="iso_time")
    return valid_points.withColumns(attribute_cols).drop("wmo_wind", "wmo_pres")


def get_points_with_storm_id(tracks: DataFrame) -> DataFrame:
    """Return the parsed points that have a non-null storm ID."""
    return parse_track_points(tracks).filter(F.col("sid").isNotNull())


def with_calm_defaults(df: DataFrame) -> DataFrame:
    """Fill missing wind and pressure values with calm-weather defaults."""
    return df.fillna(
        {name: value for name, value in CALM_DEFAULTS.items() if name in df.columns}
    )


def clean_points(tracks: DataFrame, period: Period | None = None) -> DataFrame:
    """Parse track points for the models, filling missing readings with defaults."""
    return with_calm_defaults(parse_track_points(tracks, period))


def build_track_index(regions: DataFrame) -> BoxIndex:
    """Build the spatial index that matches storm points to regions."""
    return BoxIndex.of(track_boxes(regions))


def aggregate_storm_days(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the points of all storms by ``keys`` and date.

    ``pressure``, which the standard model uses, is the daily maximum after defaults are filled,
    so one missing reading raises it to the calm default. ``min_pressure`` is the true daily minimum.
    """
    return points.groupBy(*keys, F.to_date("iso_time").alias("obs_date")).agg(
        F.count("*").alias("n_points"),
        F.max("wind").alias("wind"),
        F.max("pressure").alias("pressure"),
        F.min("pressure").alias("min_pressure"),
    )


def regional_storm_days(
    tracks: DataFrame, regions: DataFrame, period: Period
) -> DataFrame:
    """Build a storm-day lookup table from the points in each region's track bounding box."""
    matched_points = build_track_index(regions).match(clean_points(tracks, period))
    return prepare_lookup_table(
        aggregate_storm_days(matched_points, ["region_id"]), "storm-days"
    )


def global_storm_days(tracks: DataFrame, period: Period) -> DataFrame:
    """Aggregate storm days regardless of location. The period limits the broadcast size."""
    return F.broadcast(aggregate_storm_days(clean_points(tracks, period)))


def with_storm_readings(rain: DataFrame, days: DataFrame) -> DataFrame:
    """Left-join daily storm readings and add ``cyclone_flag``, preserving the row count.

    If ``days`` has no ``region_id`` column, its readings apply to every region.
    """
    join_keys = [name for name in ("region_id", "obs_date") if name in days.columns]
    reading_cols = [name for name in CALM_DEFAULTS if name in days.columns]
    joined = rain.join(days.select(*join_keys, *reading_cols), join_keys, "left")
    cyclone_flag = indicator(F.col("wind").isNotNull()).alias("cyclone_flag")
    return with_calm_defaults(joined.select(*rain.columns, *reading_cols, cyclone_flag))


def summarize_storms(points: DataFrame) -> DataFrame:
    """Return the lifetime, peak intensity and track length of each storm."""

    def compute_segment_length(window: WindowSpec) -> dict[str, Column]:
        prev_position = F.lag("lat").over(window), F.lag("lon").over(window)
        return {"leg_km": great_circle_km(*prev_position, F.col("lat"), F.col("lon"))}

    # Sort points with null coordinates first so they do not break the lag between valid points.
    has_position = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    storms = SkewAwareGroups.of(
        points.select(*POINT_COLUMNS, has_position.alias("located")), "sid"
    )
    segments = storms.with_lookback(
        ["located", "iso_time", "lat", "lon"], 1, compute_segment_length
    ).rows
    return segments.groupBy("sid").agg(
        F.min("iso_time").alias("first_time"),
        F.max("iso_time").alias("last_time"),
        F.count_distinct("iso_time").alias("n_times"),
        F.max("wind").alias("peak_wind"),
        F.min("pressure").alias("min_pressure"),
        F.zeroifnull(F.sum("leg_km")).alias("track_km"),
    )


def compute_intensification(
    points: DataFrame, threshold_knots: float = RAPID_INTENSIFICATION_KNOTS
) -> DataFrame:
    """Return each storm's maximum 24-hour wind gain and first rapid intensification time.

    Storms with no wind readings 24 hours apart are excluded. Each reading is also emitted with
    its timestamp shifted forward 24 hours, so a single aggregation pairs the readings.
    Duplicate timestamps resolve to the maximum wind.
    """
    wind_gain = F.col("wind") - F.col("day_before")
    return (
        points.selectExpr(
            "sid",
            "stack(2, iso_time, wind, NULL, iso_time + INTERVAL 24 HOURS, NULL, wind)"
            " AS (iso_time, wind, day_before)",
        )
        .groupBy("sid", "iso_time")
        .agg(F.max("wind").alias("wind"), F.max("day_before").alias("day_before"))
        .filter(wind_gain.isNotNull())
        .groupBy("sid")
        .agg(
            F.max(wind_gain).alias("peak_gain"),
            F.min(F.when(wind_gain >= threshold_knots, F.col("iso_time"))).alias(
                "first_rapid_time"
            ),
        )
    )
