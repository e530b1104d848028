"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs with `latitude` and `longitude` in degrees.

    The result is null if any coordinate is null or not finite.
    """
    start_lat = F.radians(start["latitude"])
    end_lat = F.radians(end["latitude"])
    lat_term = F.sin((end_lat - start_lat) / 2)
    lon_term = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    haversine = (
        lat_term * lat_term + F.cos(start_lat) * F.cos(end_lat) * lon_term * lon_term
    )
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return F.when(
        haversine.isNotNull() & ~F.isnan(haversine), F.asin(F.sqrt(clamped))
    ) * (2 * EARTH_RADIUS_KM)
