"""Column expressions used by the operators; each returns a ``Column``."""

from crashlens.functions.geo import haversine_km, location_key, parse_point, round_half_even
from crashlens.functions.labels import (
    CRASH_FACTOR_GROUPS,
    PERSON_FACTOR_GROUPS,
    SAFETY_GROUPS,
    SEX_LABELS,
    lookup,
    lookup_or_keep,
)
from crashlens.functions.text import blank_to_null, clean_zip, strip
from crashlens.functions.timeparse import parse_crash_date, parse_crash_datetime, parse_crash_time

__all__ = [
    "CRASH_FACTOR_GROUPS",
    "PERSON_FACTOR_GROUPS",
    "SAFETY_GROUPS",
    "SEX_LABELS",
    "blank_to_null",
    "clean_zip",
    "haversine_km",
    "location_key",
    "lookup",
    "lookup_or_keep",
    "parse_crash_date",
    "parse_crash_datetime",
    "parse_crash_time",
    "parse_point",
    "round_half_even",
    "strip",
]
