"""Short-range distance calculations on the WGS-84 ellipsoid.

Points are converted to Earth-centred, Earth-fixed (ECEF) coordinates, so the poles and the antimeridian need no special
handling. The chord between two points is converted to an arc on a sphere of mean Earth radius, which is within 0.1 mm
of the geodesic distance at ten miles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    floor,
    get,
    lit,
    radians,
    sin,
    size,
    sqrt,
    struct,
    when,
)

# WGS-84 equatorial radius in metres and flattening, the mean Earth radius in metres, and the international mile.
_EQUATORIAL_RADIUS = 6378137.0
_FLATTENING = 1 / 298.257223563
_MEAN_RADIUS = 6371008.8
METRES_PER_MILE = 1609.344

_ECCENTRICITY_SQUARED = _FLATTENING * (2 - _FLATTENING)
AXES = ("x", "y", "z")


def is_valid_point(coordinates: Column) -> Column:
    """Check that an array is a ``[longitude, latitude]`` pair with both values in range. Never returns null."""
    in_range = (F.abs(get(coordinates, 0)) <= 180) & (F.abs(get(coordinates, 1)) <= 90)
    return coalesce((size(coordinates) == 2) & in_range, lit(False))


def position(latitude: Column, longitude: Column) -> Column:
    """Convert a latitude and longitude on the ellipsoid to an ECEF ``struct<x, y, z>`` in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    normal_radius = _EQUATORIAL_RADIUS / sqrt(
        1 - _ECCENTRICITY_SQUARED * sin(lat_rad) * sin(lat_rad)
    )
    return struct(
        (normal_radius * cos(lat_rad) * cos(lon_rad)).alias("x"),
        (normal_radius * cos(lat_rad) * sin(lon_rad)).alias("y"),
        (normal_radius * (1 - _ECCENTRICITY_SQUARED) * sin(lat_rad)).alias("z"),
    )


def norm(components: list[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum((component * component for component in components), lit(0.0)))


def distance_miles(point_a: Column, point_b: Column) -> Column:
    """Return the surface distance in miles between two :func:`position` values."""
    chord = norm([point_a[axis] - point_b[axis] for axis in AXES])
    half_angle = asin(
        when(chord > 2 * _MEAN_RADIUS, 1.0).otherwise(chord / (2 * _MEAN_RADIUS))
    )
    return half_angle * (2 * _MEAN_RADIUS / METRES_PER_MILE)


def chord_metres(miles: float) -> float:
    """Convert a surface distance in miles to the straight-line chord length in metres."""
    return (
        2
        * _MEAN_RADIUS
        * math.sin(min(miles * METRES_PER_MILE / (2 * _MEAN_RADIUS), math.pi / 2))
    )


def grid_cell(point: Column, cell_size: float) -> list[Column]:
    """Return the indexes of the cell containing ``point`` in a grid of cubes with sides of ``cell_size`` metres."""
    return [floor(point[axis] / cell_size) for axis in AXES]
