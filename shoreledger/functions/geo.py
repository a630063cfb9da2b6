"""Distance and grid calculations on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
GRID_CELLS_PER_DEGREE = 16


def great_circle_km(point_a: str, point_b: str) -> Column:
    """Return the haversine distance between two struct columns with `lat` and `lon` fields."""
    haversine = f"""pow(sin(radians({point_b}.lat - {point_a}.lat) / 2), 2)
        + cos(radians({point_a}.lat)) * cos(radians({point_b}.lat)) * pow(sin(radians({point_b}.lon - {point_a}.lon) / 2), 2)"""
    return F.expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))")


def cartesian_point() -> Column:
    """Return a struct of `lat`, `lon` and the Earth-centred Cartesian coordinates `x`, `y` and `z` in km.

    Euclidean distance preserves great-circle ordering, and 3D bounding boxes work at every latitude.
    """
    return F.expr(f"""named_struct('lat', lat, 'lon', lon,
            'x', {EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lon)),
            'y', {EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lon)),
            'z', {EARTH_RADIUS_KM}D * sin(radians(lat)))""")


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def grid_cell_columns() -> dict[str, Column]:
    """Return the grid cell indices `cell_y` and `cell_x` for a row's `lat` and `lon`."""
    return {
        "cell_y": F.floor(F.col("lat") * GRID_CELLS_PER_DEGREE).cast("int"),
        "cell_x": F.floor(F.col("lon") * GRID_CELLS_PER_DEGREE).cast("int"),
    }
