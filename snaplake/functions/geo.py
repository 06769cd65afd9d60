"""Geospatial functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
COORDINATE_COLUMNS = ["latitude", "longitude"]
AXES = ("x", "y", "z")


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are in range and not the (0, 0) placeholder. Never null."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the haversine distance in km, which stays accurate for points a few metres apart."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2)
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = lat_term * lat_term + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * (lon_term * lon_term)
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to a Cartesian unit vector, avoiding special cases at the antimeridian and poles."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between unit vectors."""
    return 2 * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
