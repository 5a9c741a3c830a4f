"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometres, or null if any coordinate is null."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Cartesian coordinates on the unit sphere."""
    lat, lon = F.radians(lat), F.radians(lon)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def spatial_grid_cell(lat: Column, lon: Column, cell_size_km: float) -> list[Column]:
    """Return the x, y and z indices of the 3D grid cell that contains a point.

    Points at most ``cell_size_km`` apart differ by at most 1 in each index. Unlike a
    latitude/longitude grid, a 3D grid needs no special handling at the poles or the date line.
    """
    cells_per_radius = math.floor(EARTH_RADIUS_KM / cell_size_km * 0.999)
    return [
        F.floor(coord * cells_per_radius).cast("int") for coord in unit_vector(lat, lon)
    ]
