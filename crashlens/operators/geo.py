"""Coordinate validation, location grouping and location-based imputation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from crashlens.functions.geo import location_key, parse_point
from crashlens.operators.joins import join_many_to_one


@dataclass(frozen=True)
class Box:
    """A latitude/longitude box, edges included."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# The city's bounding box.
CITY_BOX = Box(40.4774, 40.9176, -74.2591, -73.7004)


def present(df: DataFrame, name: str) -> Column:
    """True when the field holds a value: non-null, and not NaN for floating columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def any_present(df: DataFrame, names: list[str]) -> Column:
    out = F.lit(False)
    for n in names:
        out = out | present(df, n)
    return out


def finite(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def in_box(lat: str = "latitude", lon: str = "longitude", box: Box = CITY_BOX) -> Column:
    """Both coordinates known and inside ``box``; never null."""
    la, lo = F.col(lat), F.col(lon)
    ok = finite(la) & finite(lo) & la.between(box.lat_min, box.lat_max) & lo.between(box.lon_min, box.lon_max)
    return F.coalesce(ok, F.lit(False))


def zero_point(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both coordinates equal 0; never null."""
    return F.coalesce((F.col(lat) == 0) & (F.col(lon) == 0), F.lit(False))


def drop_all_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where every field of ``cols`` is missing (NaN counts as missing)."""
    return df.filter(any_present(df, cols))


def drop_zero_point(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Drop rows whose coordinates are both 0."""
    return df.filter(~zero_point(lat, lon))


def within_box(df: DataFrame, box: Box = CITY_BOX, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Keep rows whose coordinates are both known and inside ``box``."""
    return df.filter(in_box(lat, lon, box))


def with_text_point(df: DataFrame, col: str = "location") -> DataFrame:
    """Add ``text_latitude`` and ``text_longitude`` parsed from the location text."""
    p = parse_point(col)
    return df.withColumn("_pt", p).withColumns(
        {"text_latitude": F.col("_pt.lat"), "text_longitude": F.col("_pt.lon")}
    ).drop("_pt")


def with_location_key(df: DataFrame, lat: str = "latitude", lon: str = "longitude", places: int = 5) -> DataFrame:
    """Add ``lat_key``/``lon_key``: the point rounded half-even to ``places`` decimals, scaled to longs."""
    k = location_key(lat, lon, places)
    return df.withColumns({"lat_key": k["lat_key"], "lon_key": k["lon_key"]})


def first_known_by_location(df: DataFrame, col: str, order: str = "collision_id") -> DataFrame:
    """Per location key: the value of ``col`` on the lowest ``order`` row where it is known."""
    ordering = F.when(F.col(col).isNotNull(), F.col(order))
    return (
        df.groupBy("lat_key", "lon_key")
        .agg(F.min_by(F.col(col), ordering).alias(f"_donor_{col}"))
        .filter(F.col(f"_donor_{col}").isNotNull())
    )


def impute_by_location(df: DataFrame, cols: list[str], order: str = "collision_id") -> DataFrame:
    """Fill nulls of each of ``cols`` from the lowest-``order`` known row at the same rounded point.

    ``df`` must carry ``lat_key`` and ``lon_key``. Each column is filled
    independently; known values never change; with no donor the null stays.
    Adds ``<col>_filled`` flags. The donor table has one row per location; it
    is joined back with the salted hot-key join because a fallback point can
    hold a large share of all crashes.
    """
    donors = None
    for c in cols:
        d = first_known_by_location(df, c, order)
        donors = d if donors is None else donors.join(d, ["lat_key", "lon_key"], "full")
    joined = join_many_to_one(df, donors, ["lat_key", "lon_key"], "left")
    fills = {}
    for c in cols:
        fills[f"{c}_filled"] = F.col(c).isNull() & F.col(f"_donor_{c}").isNotNull()
        fills[c] = F.coalesce(F.col(c), F.col(f"_donor_{c}"))
    return joined.withColumns(fills).drop(*[f"_donor_{c}" for c in cols])


def location_groups(df: DataFrame, order: str = "collision_id") -> DataFrame:
    """Per rounded point: crashes, sorted distinct boroughs and zips, and the first crash's coordinates.

    ``collect_set`` holds distinct labels only, which stay few per point even
    where the crash count is large.
    """
    keyed = df if "lat_key" in df.columns else with_location_key(df)
    return keyed.groupBy("lat_key", "lon_key").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.array_sort(F.collect_set("borough")).alias("boroughs"),
        F.array_sort(F.collect_set("zip_code")).alias("zips"),
        F.min_by(F.struct("latitude", "longitude"), F.col(order)).alias("_first"),
    ).select(
        (F.col("lat_key") / 1e5).alias("lat5"),
        (F.col("lon_key") / 1e5).alias("lon5"),
        "crashes",
        "boroughs",
        "zips",
        F.col("_first.latitude").alias("first_latitude"),
        F.col("_first.longitude").alias("first_longitude"),
    )
