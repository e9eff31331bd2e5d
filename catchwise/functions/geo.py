"""Spherical geometry as native column expressions.

Distances are great-circle miles on a sphere; catchments are the latitude and
longitude box that reaches a radius due north, south, east and west of a point.
Poles and the 180th meridian are not handled, as in the box test itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles (6371.0088 km).
EARTH_RADIUS_MILES = 3958.7613


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle miles between two points given in degrees; null if any input is null."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))


def lat_half_height(radius_miles) -> Column:
    """Degrees of latitude covered by `radius_miles` due north or south."""
    return F.degrees(_c(radius_miles) / F.lit(EARTH_RADIUS_MILES))


def lon_half_width(latitude, radius_miles) -> Column:
    """Degrees of longitude reached by walking `radius_miles` due east or west from `latitude`."""
    d = _c(radius_miles) / F.lit(EARTH_RADIUS_MILES)
    p = F.radians(_c(latitude))
    return F.degrees(F.atan2(F.sin(d), F.cos(d) * F.cos(p)))


def box_bounds(latitude, longitude, radius_miles) -> dict[str, Column]:
    """South, north, west and east edges of the catchment box around a point."""
    lat, lon = _c(latitude), _c(longitude)
    dlat = lat_half_height(radius_miles)
    dlon = lon_half_width(lat, radius_miles)
    return {"south": lat - dlat, "north": lat + dlat, "west": lon - dlon, "east": lon + dlon}


def in_box(lat, lon, south, north, west, east) -> Column:
    """Edges included; a null coordinate never matches."""
    lat, lon = _c(lat), _c(lon)
    return lat.between(_c(south), _c(north)) & lon.between(_c(west), _c(east))


def lat_half_height_deg(radius_miles: float) -> float:
    """Driver-side twin of `lat_half_height` for sizing grid cells."""
    return math.degrees(radius_miles / EARTH_RADIUS_MILES)
