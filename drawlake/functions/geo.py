"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs of ``latitude`` and ``longitude`` in degrees."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    hav_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    # Clamp to 1: floating-point error can push antipodal points just outside the domain of arcsine.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
