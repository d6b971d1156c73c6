"""Great-circle distances and bearings."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, expr

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = 111_195
TIE_TOLERANCE_M = 1e-6


class CoordinateColumns(NamedTuple):
    """The names of a longitude and a latitude column."""

    lon: str
    lat: str


def place(prefix: str = "") -> CoordinateColumns:
    return CoordinateColumns(f"{prefix}lon", f"{prefix}lat")


HERE = place()
FROM = place("from_")
TO = place("to_")


def has_valid_coordinates_sql(coords: CoordinateColumns = HERE) -> str:
    """Check that longitude and latitude are in range. NaN fails, as Spark orders it above every number."""
    return f"({coords.lon} >= -180 AND {coords.lon} <= 180 AND {coords.lat} >= -90 AND {coords.lat} <= 90)"


def has_valid_coordinates(coords: CoordinateColumns = HERE) -> Column:
    return expr(has_valid_coordinates_sql(coords))


def unlocated(coords: CoordinateColumns = HERE) -> Column:
    return expr(f"{has_valid_coordinates_sql(coords)} IS NOT TRUE")


def distance_sql(a: CoordinateColumns, b: CoordinateColumns) -> str:
    haversine = (
        f"pow(sin(radians({b.lat} - {a.lat}) / 2), 2)"
        f" + cos(radians({a.lat})) * cos(radians({b.lat})) * pow(sin(radians({b.lon} - {a.lon}) / 2), 2)"
    )
    metres = f"{2 * EARTH_RADIUS_M}D * asin(least(sqrt({haversine}), 1D))"
    return f"if({a.lon} IS NULL OR {b.lon} IS NULL, NULL, {metres})"


def distance_m(a: CoordinateColumns, b: CoordinateColumns) -> Column:
    """Return the great-circle distance in metres, which is exactly 0 for equal coordinates."""
    return expr(distance_sql(a, b))


def bearing(a: CoordinateColumns, b: CoordinateColumns) -> Column:
    """Return the initial great-circle bearing from `a` to `b` in degrees clockwise from north, or null if equal."""
    delta_lon = f"radians({b.lon} - {a.lon})"
    lat_a = f"radians({a.lat})"
    lat_b = f"radians({b.lat})"
    return expr(
        f"""
        CASE WHEN {a.lon} != {b.lon} OR {a.lat} != {b.lat} THEN degrees(atan2(
            sin({delta_lon}) * cos({lat_b}),
            cos({lat_a}) * sin({lat_b}) - sin({lat_a}) * cos({lat_b}) * cos({delta_lon}))) END"""
    )


def cartesian_sql(coords: CoordinateColumns, unit_m: float) -> list[str]:
    """Return Earth-centred x, y and z in units of `unit_m`. Gridding these avoids antimeridian and pole edge cases."""
    radius = f"{EARTH_RADIUS_M / unit_m}D"
    lon = f"radians({coords.lon})"
    lat = f"radians({coords.lat})"
    return [
        f"{radius} * cos({lat}) * cos({lon})",
        f"{radius} * cos({lat}) * sin({lon})",
        f"{radius} * sin({lat})",
    ]


def enclosing_cube(coords: CoordinateColumns, diameter_m: float) -> Column:
    """Return a point's 3D grid cell, sized so that any two points in it are within `diameter_m`."""
    cell_size_m = 0.999 * diameter_m / math.sqrt(3)
    return array(
        *(expr(f"floor({axis})") for axis in cartesian_sql(coords, cell_size_m))
    )


def z_order(coords: CoordinateColumns = HERE) -> Column:
    """Return the Z-order (Morton) code of a point, so that ranges of values preserve spatial locality."""

    def spread_bits(degrees: str) -> str:
        return f"bigint(conv(bin(floor(({degrees}) * 1048576)), 4, 10))"

    return expr(
        f"2 * {spread_bits(f'{coords.lon} + 180')} + {spread_bits(f'{coords.lat} + 90')}"
    )
