"""Storm-related rainfall aggregations, by region and by grid cell."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatewatch.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    spatial_grid_cell,
    unit_vector,
)
from spatewatch.functions.numbers import finite_or_null
from spatewatch.functions.periods import month_start
from spatewatch.limits import repartition_by_keys, max_broadcast_rows
from spatewatch.operators.storms import with_storm_readings
from spatewatch.storage.scratch import materialize

FOOTPRINT_KM = 100.0
SPATIAL_JOIN_KEY = ["cube_x", "cube_y", "cube_z"]
AXES = ["x", "y", "z"]


def regional_impacts(matched_points: DataFrame, rain: DataFrame) -> DataFrame:
    """Return the date range, peak wind and total rainfall for each region and storm.

    Storm intervals are equi-joined to daily rainfall on region and month, which keeps the range
    join cheap even for intervals that span years.
    """
    point_date = F.to_date("iso_time")
    storm_intervals = matched_points.groupBy("region_id", "sid").agg(
        F.min(point_date).alias("first_date"),
        F.max(point_date).alias("last_date"),
        F.max("wind").alias("peak_wind"),
    )
    months = F.sequence(
        month_start("first_date"), "last_date", F.expr("INTERVAL 1 MONTH")
    )
    daily_rain = rain.groupBy(F.col("region_id").alias("rain_region"), "obs_date").agg(
        F.avg("rainfall_mm").alias("rainfall_mm")
    )
    join_conditions = [
        F.col("rain_region") == F.col("region_id"),
        month_start("obs_date") == F.col("month"),
        F.col("obs_date").between(F.col("first_date"), F.col("last_date")),
    ]
    return (
        storm_intervals.withColumn("month", F.explode(months))
        .join(daily_rain.hint("merge"), join_conditions, "left")
        .groupBy(*storm_intervals.columns)
        .agg(
            F.count("rainfall_mm").alias("rain_dates"),
            F.sum("rainfall_mm").alias("rainfall_mm"),
        )
    )


def rain_footprints(
    points: DataFrame, cells: DataFrame, radius_km: float = FOOTPRINT_KM
) -> DataFrame:
    """Aggregate rainfall per storm and date over cells within ``radius_km`` of that day's points.

    Points and cells are equi-joined on date and a 3D spatial bucket. Points on dates missing from
    the grid are filtered out first, as are cells in buckets with no nearby storm. A storm's points
    near a bucket are collected into one row, so each storm-cell pair occurs once per date and
    needs no deduplication.
    """
    join_keys = ["obs_date", *SPATIAL_JOIN_KEY]
    cells = cells.withColumn("obs_date", F.to_date("obs_time"))
    # Safe to broadcast: there is only one row per date.
    grid_dates = F.broadcast(cells.select("obs_date").distinct())
    storm_positions = materialize(
        points.selectExpr(
            "sid", "date(iso_time) obs_date", "lat storm_lat", "lon storm_lon"
        )
        .dropna()
        .join(grid_dates, "obs_date", "left_semi")
        .distinct(),
        "storm-fixes",
    )
    offsets = [
        list(offset) for offset in product((-1, 0, 1), repeat=len(SPATIAL_JOIN_KEY))
    ]
    bucket = spatial_grid_cell(F.col("storm_lat"), F.col("storm_lon"), radius_km)
    neighbour_buckets = storm_positions.withColumn(
        "step", F.explode(F.lit(offsets))
    ).select(
        *storm_positions.columns,
        *[
            (bucket[axis] + F.col("step")[axis]).alias(name)
            for axis, name in enumerate(SPATIAL_JOIN_KEY)
        ],
    )
    position = dict(zip(AXES, unit_vector(F.col("storm_lat"), F.col("storm_lon"))))
    margin = 1.001 * radius_km / EARTH_RADIUS_KM
    storm_buckets = materialize(
        repartition_by_keys(
            neighbour_buckets, len(offsets) * storm_positions.count(), "sid", *join_keys
        )
        .groupBy("sid", *join_keys)
        .agg(
            F.collect_list(F.struct("storm_lat", "storm_lon")).alias("fixes"),
            *[
                (F.min(value) - margin).alias(f"{axis}_from")
                for axis, value in position.items()
            ],
            *[
                (F.max(value) + margin).alias(f"{axis}_to")
                for axis, value in position.items()
            ],
        ),
        "storm-passes",
    )

    lat, lon = F.col("lat"), F.col("lon")
    valid_cells = cells.filter(finite_or_null("rainfall_mm").isNotNull())
    valid_cells = valid_cells.withColumns(
        dict(zip(SPATIAL_JOIN_KEY, spatial_grid_cell(lat, lon, radius_km)))
    )
    n_storm_buckets = storm_buckets.count()
    if n_storm_buckets <= max_broadcast_rows(cells.sparkSession):
        valid_cells = valid_cells.join(
            F.broadcast(storm_buckets.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
    n_rows = cells.count() + n_storm_buckets
    daily_cell_rain = (
        repartition_by_keys(valid_cells, n_rows, *join_keys)
        .groupBy(*join_keys, "lat", "lon")
        .agg(F.avg("rainfall_mm").alias("cell_mm"))
        .withColumns(dict(zip(AXES, unit_vector(lat, lon))))
    )

    def is_within_radius(point: Column) -> Column:
        return (
            great_circle_km(point["storm_lat"], point["storm_lon"], lat, lon)
            <= radius_km
        )

    in_bbox = F.expr(
        " AND ".join(f"{axis} BETWEEN {axis}_from AND {axis}_to" for axis in AXES)
    )
    return (
        daily_cell_rain.join(
            repartition_by_keys(storm_buckets, n_rows, *join_keys).hint("shuffle_hash"),
            join_keys,
        )
        .filter(in_bbox & F.exists("fixes", is_within_radius))
        .groupBy("sid", "obs_date")
        .agg(
            F.count("*").alias("n_cells"),
            F.avg("cell_mm").alias("mean_mm"),
            F.max("cell_mm").alias("max_mm"),
        )
    )


def count_compound_days(labelled_days: DataFrame, storm_days: DataFrame) -> DataFrame:
    """Count the rows per region that are flood days, storm days, both or neither."""
    is_flood_day = F.col("flooded").eqNullSafe(1)
    is_storm_day = F.col("cyclone_flag") == 1
    return (
        with_storm_readings(labelled_days, storm_days)
        .groupBy("region_id")
        .agg(
            F.count_if(is_flood_day & is_storm_day).alias("both_days"),
            F.count_if(is_flood_day & ~is_storm_day).alias("flood_only_days"),
            F.count_if(~is_flood_day & is_storm_day).alias("cyclone_only_days"),
            F.count_if(~is_flood_day & ~is_storm_day).alias("calm_days"),
        )
    )
