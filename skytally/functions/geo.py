"""Distances on a spherical Earth. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance, which is exactly 0 for equal coordinates."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def cartesian_km(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Return Earth-centred `x`, `y` and `z`, which need no special handling at the poles or the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_KM,
        "y": F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_KM,
        "z": F.sin(lat_rad) * EARTH_RADIUS_KM,
    }


def chord_km(arc_km: float) -> float:
    """Return the straight-line distance between two points that are `arc_km` apart along the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. NaN gives false; a null coordinate gives null or false."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)
