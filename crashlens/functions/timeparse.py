"""Strict, zone-free parsing of the feed's crash date and time text.

Dates are ``M/d/yyyy`` (one or two digit month and day) or ``yyyy-MM-dd``;
times are ``H:mm`` or ``H:mm:ss``. Surrounding white space is ignored. The
result is a wall-clock ``TIMESTAMP_NTZ`` built from the parts, so no session
time zone or daylight-saving rule can move it, and an impossible calendar date
(30 February) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import strip

_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
_TIME = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"


def parse_crash_date(date_col: Column | str) -> Column:
    """The calendar date of the text, or null when it is not a real date in either format.

    The shape is checked with a regular expression first (exactly four year
    digits, nothing else around), then the calendar date is read with
    ``try_to_date``, which gives null for dates such as 30 February.
    """
    d = strip(date_col)
    us = F.when(d.rlike(_US_DATE), F.call_function("try_to_date", d, F.lit("M/d/yyyy")))
    iso = F.when(d.rlike(_ISO_DATE), F.call_function("try_to_date", d, F.lit("yyyy-MM-dd")))
    return F.coalesce(us, iso)


def parse_crash_time(time_col: Column | str) -> Column:
    """Seconds after midnight, or null unless the text is H:mm or H:mm:ss within a day."""
    t = strip(time_col)
    parts = F.split(t, ":")
    hour = F.try_element_at(parts, F.lit(1)).try_cast("int")
    minute = F.try_element_at(parts, F.lit(2)).try_cast("int")
    second = F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(0))
    valid = t.rlike(_TIME) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(valid, hour * 3600 + minute * 60 + second)


def combine_date_time(date: Column, seconds: Column) -> Column:
    """A parsed date plus seconds after midnight as a zone-free timestamp (null if either is null)."""
    return F.timestamp_add("SECOND", seconds, date.cast("timestamp_ntz"))


def parse_crash_datetime(date_col: Column | str, time_col: Column | str) -> Column:
    """Date and time text combined into one timestamp without zone; null when either fails."""
    return combine_date_time(parse_crash_date(date_col), parse_crash_time(time_col))
