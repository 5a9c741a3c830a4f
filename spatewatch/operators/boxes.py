"""Spatial joins with latitude-longitude boxes, as equi-joins on square tiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatewatch.functions.numbers import indicator
from spatewatch.limits import broadcast_if_small, max_broadcast_rows
from spatewatch.operators.groups import SkewAwareGroups
from spatewatch.storage.scratch import materialize

EDGES = ("south", "north", "west", "east")

# Tile meshes to choose from. On the first, no box covers more than four tiles.
TILES_PER_DEGREE = (1 / 512, 1 / 32, 1 / 8, 1 / 2, 1, 2, 4, 8, 16, 64, 256, 1024)

# Coordinates beyond this share the outermost tiles, so that any finite box has bounded cover.
MAX_ABS_DEGREES = 360.0


class Extent(NamedTuple):
    """One box, edges included."""

    south: float
    north: float
    west: float
    east: float


def rain_boxes(regions: DataFrame) -> DataFrame:
    """Each region's box for rainfall."""
    return regions.select("region_id", "lat_min", "lat_max", "lon_min", "lon_max").toDF(
        "region_id", *EDGES
    )


def track_boxes(regions: DataFrame) -> DataFrame:
    """Each region's box for storm points, which reaches further west, out to sea."""
    return regions.select(
        "region_id", "lat_min", "lat_max", "track_lon_min", "lon_max"
    ).toDF("region_id", *EDGES)


@dataclass(frozen=True)
class BoxIndex:
    """Boxes listed under every tile they cover, so that a point meets only its own tile's."""

    entries: DataFrame
    n_entries: int
    tiles_per_degree: float
    extent: Extent

    @classmethod
    def of(cls, boxes: DataFrame, tiles_per_box: int = 64) -> BoxIndex:
        """Index boxes on the finest mesh that averages at most ``tiles_per_box`` entries.

        One aggregate over the boxes sizes the index for every mesh. A coarser mesh is taken if
        that keeps the index small enough to broadcast.
        """
        south, north, west, east = (_tile_index(edge, "mesh") for edge in EDGES)
        choices = (
            boxes.withColumn(
                "mesh", F.explode(F.expr(f"array{TILES_PER_DEGREE}::array<double>"))
            )
            .groupBy("mesh")
            .agg(
                F.sum((north - south + 1.0) * (east - west + 1.0)).alias("n_entries"),
                F.expr(
                    "array(min(south), max(north), min(west), max(east)) AS outline"
                ),
                F.count("*").alias("n_boxes"),
            )
            .collect()
        )
        limit = max_broadcast_rows(boxes.sparkSession)
        affordable = [
            (mesh, int(n_entries), Extent(*outline))
            for mesh, n_entries, outline, n_boxes in choices
            if n_entries <= max(4 * n_boxes, min(tiles_per_box * n_boxes, limit))
        ]
        mesh, n_entries, extent = max(
            affordable, default=(1.0, 0, Extent(0.0, 0.0, 0.0, 0.0))
        )
        entries = (
            boxes.withColumn(
                "_y", F.explode(F.sequence(*_tile_range("south", "north", mesh)))
            )
            .withColumn("_x", F.explode(F.sequence(*_tile_range("west", "east", mesh))))
            .select(*boxes.columns, _tile_key(F.col("_y"), F.col("_x")).alias("tile"))
        )
        return cls(entries, n_entries, mesh, extent)

    def within_extent(self, points: DataFrame) -> DataFrame:
        """Drop points outside all boxes' common outline, by a filter that reaches the scan."""
        south, north, west, east = self.extent
        return points.filter(
            F.col("lat").between(south, north) & F.col("lon").between(west, east)
        )

    def match(self, points: DataFrame) -> DataFrame:
        """One row per point (``lat``, ``lon``) and box holding it, with the box's other columns.

        An index too large to broadcast is joined by a shuffle on the tile, where adaptive
        execution splits crowded tiles.
        """
        own_tile = F.col("tile") == _tile_key(
            *_tile_range("lat", "lon", self.tiles_per_degree)
        )
        inside = F.expr("lat BETWEEN south AND north AND lon BETWEEN west AND east")
        entries = broadcast_if_small(self.entries, self.n_entries)
        return points.join(entries, own_tile & inside).drop("tile", *EDGES)


def build_adjacency_edges(
    nodes: DataFrame, boxes: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Links (``src``, ``dst``) that connect nodes exactly as the touching of their boxes does.

    ``nodes`` has a ``node`` id, a ``region_id`` and the ``within`` columns, which linked nodes
    share. A pile of overlapping boxes has quadratically many touching pairs, so pairs are never
    listed. Each band of latitude is swept instead. A box that *spans* the band meets, in
    latitude, every box in it, so two links for each box are enough:

    * westwards, to the spanning box that reaches furthest east, if that reaches this box;
    * eastwards, to the next spanning box, if this box reaches it. If this box spans too, it is
      enough that an earlier box reaches both.
    """
    bands = materialize(
        latitude_bands(boxes.join(nodes, "region_id", "left_semi")), "bands"
    )
    backwards = {"east_first": -F.col("west"), "last_node_first": F.bitwise_not("node")}
    entries = nodes.join(bands, "region_id").withColumns(backwards)
    spans, forwards = F.col("spans"), ["west", "node"]
    swept = (
        SkewAwareGroups.of(entries, *within, "tile", "level", "band")
        .with_earlier_max(forwards, "behind", F.when(spans, F.struct("east", "node")))
        .with_earlier_max(forwards, "reach", F.col("east"))
        .with_earlier_max(
            [*backwards], "ahead", F.when(spans, F.struct(*backwards, *forwards))
        )
        .rows
    )
    reach = F.when(spans, F.greatest("east", "reach")).otherwise(F.col("east"))
    partners = F.array(
        F.when(F.col("behind.east") >= F.col("west"), F.col("behind.node")),
        F.when(F.col("ahead.west") <= reach, F.col("ahead.node")),
    )
    return swept.select(
        F.col("node").alias("src"), F.explode(partners).alias("dst")
    ).dropna()


def latitude_bands(boxes: DataFrame) -> DataFrame:
    """File each box of a tile under O(log n) bands, which at ``level`` k are 2 ** k lanes tall.

    A box ``spans`` the fewest bands that make up its lanes, and is also listed in every band
    that holds its southernmost lane. Two boxes overlap in latitude exactly if one of them spans
    a band that lists the other.
    """
    first, beyond = F.col("first"), F.col("beyond")
    home = F.expr("shiftright(first_lane, level)")
    spanned = F.array_compact(
        F.array(
            F.when((first < beyond) & (first % 2 == 1), first),
            F.when((first < beyond) & (beyond % 2 == 1), beyond - 1),
        )
    )
    return (
        _assign_latitude_lanes(boxes)
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.length(F.bin("n_lanes")) - 1))
        )
        .withColumn("first", -F.expr("shiftright(-first_lane, level)"))
        .withColumn("beyond", F.expr("shiftright(last_lane + 1, level)"))
        .withColumn("band", F.explode(F.array_union(spanned, F.array(home))))
        .withColumn("spans", F.array_contains(spanned, F.col("band")))
        .select("tile", "level", "band", "region_id", "west", "east", "spans")
    )


def _assign_latitude_lanes(boxes: DataFrame) -> DataFrame:
    """Give each box a range of lanes; two ranges in a tile meet exactly if the latitudes do.

    Going north, a new lane starts wherever a box opens after another has closed.
    """
    rims = BoxIndex.of(boxes, tiles_per_box=8).entries.selectExpr(
        "tile",
        "region_id",
        "west",
        "east",
        "stack(2, south, false, north, true) AS (lat, closes)",
    )
    northward = ["lat", "closes", "region_id"]
    numbered = (
        SkewAwareGroups.of(rims, "tile")
        .with_lookback(
            northward,
            1,
            lambda rim: {
                "starts": indicator(F.lag("closes").over(rim) & ~F.col("closes"))
            },
        )
        .with_running_totals(northward, "starts")
    )
    return numbered.rows.groupBy("tile", "region_id", "west", "east").agg(
        F.min("running_starts").alias("first_lane"),
        F.max("running_starts").alias("last_lane"),
        (F.max("total_starts") + 1).alias("n_lanes"),
    )


def _tile_index(name: str, mesh: float | str) -> Column:
    """A coordinate's tile number, on a mesh given as a number or by a column."""
    clamped = f"least(greatest({name}, {-MAX_ABS_DEGREES}D), {MAX_ABS_DEGREES}D)"
    return F.expr(f"floor({clamped} * {mesh})")


def _tile_range(first: str, second: str, mesh: float) -> tuple[Column, Column]:
    return _tile_index(first, mesh), _tile_index(second, mesh)


def _tile_key(y: Column, x: Column) -> Column:
    return F.shiftleft(y, 32) + x
