"""Nearest-neighbour search for earlier storms with similar tracks.

Tracks are compared by Hausdorff distance: the maximum distance from a point on either track to
the nearest point on the other. Points are converted to 3D unit vectors, so the poles and the
antimeridian need no special handling.

For dense data, the search starts with a small radius and doubles it only for storms that still
lack analogs. This keeps the number of comparisons per storm low regardless of archive size.
"""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.functions.geo import EARTH_RADIUS_KM, unit_vector
from spatewatch.functions.periods import Period
from spatewatch.storage.scratch import prepare_lookup_table, materialize

AXES = ("x", "y", "z")

# Approximate block size for track comparisons, so a whole track never has to fit in one task.
POINTS_PER_BLOCK = 512

# Halve the initial radius, up to MAX_HALVINGS times, until the average storm's grid cell
# contains at most STORMS_PER_CELL storms.
MAX_HALVINGS = 10
STORMS_PER_CELL = 32


def storm_analogs(
    points: DataFrame, period: Period, max_km: float = 500.0, top_n: int = 5
) -> DataFrame:
    """For each storm starting in the period, find the nearest storms that ended before it began.

    Analogs are within ``max_km`` and are ranked by distance rounded to metres, then by ID.
    Points with invalid coordinates are ignored, and duplicates do not affect the result.
    """
    valid_points = points.filter(
        F.col("lat").between(-90, 90) & F.col("lon").isNotNull()
    )
    xyz_columns = map(Column.alias, unit_vector(F.col("lat"), F.col("lon")), AXES)
    valid_points = materialize(
        valid_points.select("sid", "iso_time", "wind", *xyz_columns), "located-points"
    )
    storms = valid_points.groupBy("sid").agg(
        F.min("iso_time").alias("first_time"),
        F.max("iso_time").alias("last_time"),
        F.max("wind").alias("peak_wind"),
        F.array(*map(F.min, AXES), *map(F.max, AXES)).alias("faces"),
    )
    storms = materialize(storms, "storms")
    query_storms = storms.filter(period.holds_time("first_time"))
    results = []
    distance_m = F.round(F.col("distance_km") * 1000)
    rank = F.row_number().over(
        Window.partitionBy("sid").orderBy(distance_m, "analog_sid")
    )
    positions, blocks = _build_track_positions(valid_points)
    for halvings in range(_choose_initial_halvings(storms, max_km), -1, -1):
        radius_km = max_km / 2**halvings
        pairs = materialize(
            _candidate_pairs(query_storms, storms, radius_km), "candidate-pairs"
        )
        nearest = (
            _with_distances(pairs, positions, blocks)
            .filter(F.col("distance_km") <= radius_km)
            .select(
                "sid", rank.alias("place"), "analog_sid", "distance_km", "peak_wind"
            )
            .filter(F.col("place") <= top_n)
        )
        if halvings:
            nearest = materialize(nearest, "nearest")
            is_final = (F.col("place") == top_n) & (distance_m < radius_km * 1000 - 1)
            resolved_ids = nearest.filter(is_final).select("sid")
            nearest = nearest.join(resolved_ids, "sid", "left_semi")
            query_storms = materialize(
                query_storms.join(resolved_ids, "sid", "left_anti"), "searching"
            )
        results.append(nearest)
    return reduce(DataFrame.union, results)


def _unit_sphere_radius(radius_km: float | Column) -> float | Column:
    """Scale a radius to the unit sphere, with a margin for rounding error."""
    return radius_km / EARTH_RADIUS_KM * 1.001


def _corner_cell(cell_size: float | Column) -> Column:
    return F.transform(
        F.slice("faces", 1, len(AXES)), lambda bound: F.floor(bound / cell_size)
    )


def _choose_initial_halvings(storms: DataFrame, max_km: float) -> int:
    halvings = F.explode(F.sequence(F.lit(0), F.lit(MAX_HALVINGS)))
    n_storms = F.col("count").cast("double")
    candidates = (
        storms.withColumn("halvings", halvings)
        .groupBy(
            "halvings",
            _corner_cell(_unit_sphere_radius(max_km / 2 ** F.col("halvings"))),
        )
        .count()
        .groupBy("halvings")
        .agg((F.sum(n_storms * n_storms) / F.sum(n_storms)).alias("crowding"))
        .filter(
            (F.col("crowding") <= STORMS_PER_CELL) | (F.col("halvings") == MAX_HALVINGS)
        )
    )
    return candidates.agg(F.min("halvings")).first()[0] or 0


def _candidate_pairs(
    query_storms: DataFrame, storms: DataFrame, radius_km: float
) -> DataFrame:
    """Pair each query storm with the earlier storms that could be within ``radius_km``.

    If two tracks are within the radius, so are all six corresponding faces of their 3D bounding
    boxes. This allows an equi-join on the grid cell containing each box's minimum corner, with
    the query side expanded to neighbouring cells.
    """
    scaled_radius = _unit_sphere_radius(radius_km)
    cell = _corner_cell(scaled_radius)
    offsets = [list(offset) for offset in product((-1, 0, 1), repeat=len(AXES))]
    query_cells = (
        query_storms.withColumn("step", F.explode(F.lit(offsets)))
        .select(
            "sid", "first_time", "faces", F.zip_with(cell, "step", lambda a, b: a + b)
        )
        .toDF("sid", "first_time", "faces", "cube")
    )
    analog_cells = storms.select("sid", "last_time", "faces", "peak_wind", cell).toDF(
        "analog_sid", "last_time", "analog_faces", "peak_wind", "cube"
    )
    face_distances = F.zip_with("faces", "analog_faces", lambda a, b: F.abs(a - b))
    return (
        query_cells.join(analog_cells, "cube")
        .filter(
            (F.col("last_time") < F.col("first_time"))
            & (F.array_max(face_distances) <= scaled_radius)
        )
        .select("sid", "analog_sid", "peak_wind")
    )


def _build_track_positions(valid_points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each storm's distinct positions, both as individual rows and grouped into blocks."""
    points = materialize(
        valid_points.select(F.col("sid").alias("own"), *AXES).distinct(), "positions"
    )
    block_counts = points.groupBy("own").agg(
        F.ceil(F.count("*") / POINTS_PER_BLOCK).alias("n_blocks")
    )
    blocks = (
        points.join(prepare_lookup_table(block_counts, "track-sizes"), "own")
        .groupBy(
            F.col("own").alias("other"),
            F.pmod(F.hash(*AXES), "n_blocks").alias("block"),
        )
        .agg(F.collect_list(F.struct(*AXES)).alias("others"))
    )
    return points, materialize(blocks, "track-blocks")


def _with_distances(
    pairs: DataFrame, points: DataFrame, blocks: DataFrame
) -> DataFrame:
    def squared_chord(other: Column) -> Column:
        return sum((F.col(axis) - other[axis]) ** 2 for axis in AXES)

    both_directions = F.expr(
        "stack(2, sid, analog_sid, analog_sid, sid) AS (own, other)"
    )
    half_chord = F.least(F.sqrt(F.max("nearest")) / 2, F.lit(1.0))
    return (
        pairs.select("*", both_directions)
        .join(blocks, "other")
        .join(points, "own")
        .groupBy(*pairs.columns, "own", *AXES)
        .agg(F.min(F.array_min(F.transform("others", squared_chord))).alias("nearest"))
        .groupBy(*pairs.columns)
        .agg((2 * EARTH_RADIUS_KM * F.asin(half_chord)).alias("distance_km"))
    )
