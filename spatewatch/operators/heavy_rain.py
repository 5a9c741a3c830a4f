"""Spatial extent and spatiotemporal clustering of heavy rain on the grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatewatch.defaults import HEAVY_RAIN_MM
from spatewatch.functions.numbers import finite_or_null
from spatewatch.functions.periods import month_label, month_start
from spatewatch.operators.components import assign_node_ids, with_connected_components

SQUARES_PER_DEGREE = 8

# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def filter_heavy_rain_cells(
    cells: DataFrame, min_rainfall_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """Return the cell rows with finite rainfall of at least ``min_rainfall_mm``."""
    return cells.filter(
        (F.col("rainfall_mm") >= min_rainfall_mm)
        & finite_or_null("rainfall_mm").isNotNull()
    )


def estimate_extent(heavy_cells: DataFrame) -> DataFrame:
    """Estimate distinct locations per month, and overall by merging the monthly HLL sketches."""
    monthly_sketches = heavy_cells.groupBy(month_start("obs_time").alias("month")).agg(
        F.count("*").alias("heavy_rows"),
        F.hll_sketch_agg(F.xxhash64("lat", "lon"), SKETCH_BITS).alias("sketch"),
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month_label("month"), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("heavy_rows").alias("heavy_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("places"),
        )
    )


def cluster_rain_systems(heavy_cells: DataFrame) -> DataFrame:
    """Return one row per connected component of heavy rain patches.

    A patch is one grid square on one date. Patches are connected if they share a side on the
    same day or cover the same square on consecutive days.
    """
    patches = assign_node_ids(
        heavy_cells.groupBy(
            F.unix_date(F.to_date("obs_time")).alias("day"),
            F.floor(F.col("lat") * SQUARES_PER_DEGREE).cast("int").alias("y"),
            F.floor(F.col("lon") * SQUARES_PER_DEGREE).cast("int").alias("x"),
        ).agg(F.max("rainfall_mm").alias("peak_mm"))
    )
    neighbours = patches.selectExpr(
        "node AS src",
        "stack(3, day + 1, y, x, day, y + 1, x, day, y, x + 1) AS (day, y, x)",
    )
    edges = neighbours.join(patches, ["day", "y", "x"]).selectExpr("src", "node AS dst")
    squares = (
        with_connected_components(patches, edges)
        .groupBy("component", "y", "x")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_patches"),
            F.max("peak_mm").alias("peak_mm"),
        )
    )
    first_patch = F.min(F.struct("first_day", "y", "x"))
    systems = squares.groupBy("component").agg(
        F.date_from_unix_date(first_patch["first_day"]).alias("start_date"),
        first_patch["y"].alias("start_y"),
        first_patch["x"].alias("start_x"),
        F.date_from_unix_date(F.max("last_day")).alias("end_date"),
        F.sum("n_patches").alias("n_patches"),
        F.count("*").alias("n_squares"),
        F.max("peak_mm").alias("peak_mm"),
    )
    return systems.drop("component")
