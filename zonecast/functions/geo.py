"""Coordinates: decimal text to numbers, and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as typed in the location lists: optional sign, digits
# with an optional '.' fraction (or a bare fraction), no blanks or exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """The text as a double when it is a plain decimal, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_coordinate(text: Column | str, limit: float) -> Column:
    """A decimal within [-limit, limit], else NULL."""
    v = parse_decimal(text)
    return F.when(v.between(-limit, limit), v)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
