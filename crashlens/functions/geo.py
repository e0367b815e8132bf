"""Coordinate expressions: point text parsing, rounding keys, distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# A decimal number as the location text writes it (optional sign, digits,
# optional fraction, optional exponent).
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def parse_point(col: Column | str) -> Column:
    """Parse '(lat, lon)' text into ``struct(lat, lon)``.

    White space and both brackets are removed, the rest is split on commas;
    unless exactly two finite decimal numbers result, both fields are null.
    """
    body = F.regexp_replace(_c(col), r"[\s()]", "")
    parts = F.split(body, ",", -1)
    two = F.size(parts) == 2
    lat_txt, lon_txt = F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2))
    ok = two & lat_txt.rlike(_NUMBER) & lon_txt.rlike(_NUMBER)
    lat, lon = lat_txt.try_cast("double"), lon_txt.try_cast("double")
    finite = ok & ~F.isnan(lat) & ~F.isnan(lon) & (F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf"))
    return F.struct(F.when(finite, lat).alias("lat"), F.when(finite, lon).alias("lon"))


def round_half_even(col: Column | str, places: int = 5) -> Column:
    """Round by scaling and ``rint`` (half to even on the scaled double)."""
    scale = 10.0**places
    return F.rint(_c(col) * scale) / scale


def location_key(lat: Column | str, lon: Column | str, places: int = 5) -> Column:
    """Grouping key of a point rounded half-even to ``places`` decimals, as two longs."""
    scale = 10.0**places
    return F.struct(
        F.rint(_c(lat) * scale).cast("long").alias("lat_key"),
        F.rint(_c(lon) * scale).cast("long").alias("lon_key"),
    )


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius 6,371 km."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
