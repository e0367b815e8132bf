"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(col: Column | str) -> Column:
    """Remove surrounding white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def blank_to_null(col: Column | str) -> Column:
    """Null for text that is empty after stripping; other text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(strip(c) != "", c)


def clean_zip(col: Column | str) -> Column:
    """Zip text clean-up: strip, turn 'NNNNN.0' into 'NNNNN', blank into null."""
    s = strip(col)
    s = F.regexp_replace(s, r"^(\d{5})\.0$", "$1")
    return F.when(s != "", s)


def nan_to_null(col: Column | str) -> Column:
    """Floating NaN becomes SQL null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
