"""Recoding and rule-based filling of crash and person columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import (
    CRASH_FACTOR_GROUPS,
    PERSON_FACTOR_GROUPS,
    SAFETY_GROUPS,
    lookup,
    lookup_or_keep,
)
from crashlens.schemas import CRASH_FACTORS, STREETS


def fill_constants(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls of each column by its constant."""
    return df.fillna(defaults)


def fill_streets(df: DataFrame) -> DataFrame:
    """Move off street into on street when on and cross street are both null, then fill placeholders."""
    on, cross, off = (F.col(c) for c in STREETS)
    moved = F.when(on.isNull() & cross.isNull(), off).otherwise(on)
    return df.withColumns(
        {
            "on_street_name": F.coalesce(moved, F.lit("Unknown Street")),
            "cross_street_name": F.coalesce(cross, F.lit("No Cross Street")),
            "off_street_name": F.coalesce(off, F.lit("No Off Street")),
        }
    )


def fill_total_from_parts(df: DataFrame, total: str, parts: list[str]) -> DataFrame:
    """A null total becomes the sum of its parts, null parts counting 0; known totals stay."""
    summed = sum((F.coalesce(F.col(p), F.lit(0)) for p in parts), F.lit(0))
    return df.withColumn(total, F.coalesce(F.col(total), summed.cast(df.schema[total].dataType)))


def fill_casualty_totals(df: DataFrame) -> DataFrame:
    """Null injured and killed totals from their pedestrian, cyclist and motorist parts."""
    for outcome in ("injured", "killed"):
        df = fill_total_from_parts(
            df,
            f"number_of_persons_{outcome}",
            [f"number_of_{who}_{outcome}" for who in ("pedestrians", "cyclist", "motorist")],
        )
    return df


def standardize_factors(df: DataFrame, cols: list[str] = CRASH_FACTORS) -> DataFrame:
    """One lookup per crash factor slot; unlisted labels and nulls pass through."""
    return df.withColumns({c: lookup_or_keep(c, CRASH_FACTOR_GROUPS) for c in cols})


def group_safety_equipment(df: DataFrame, col: str = "safety_equipment") -> DataFrame:
    """Null becomes 'No Equipment', then the label maps to its group; unlisted labels become null."""
    return df.withColumn(col, lookup(F.coalesce(F.col(col), F.lit("No Equipment")), SAFETY_GROUPS))


def combined_person_factor(first: str = "contributing_factor_1", second: str = "contributing_factor_2") -> Column:
    """Both person factors mapped to their groups, nulls and repeats dropped, slot order kept, joined by '& '."""
    groups = F.array_distinct(F.array_compact(F.array(lookup(first, PERSON_FACTOR_GROUPS), lookup(second, PERSON_FACTOR_GROUPS))))
    return F.when(F.size(groups) > 0, F.array_join(groups, "& ")).otherwise(F.lit("Unspecified"))


def derived_role(
    person_type: str = "person_type", injury: str = "person_injury", role: str = "ped_role"
) -> Column:
    """Role by the first matching rule: injured occupant is Driver; recorded role; Pedestrian; injured bicyclist; Other."""
    t, i, r = F.col(person_type), F.col(injury), F.col(role)
    return (
        F.when((t == "Occupant") & (i == "Injured"), F.lit("Driver"))
        .when(r.isNotNull(), r)
        .when(t == "Pedestrian", F.lit("Pedestrian"))
        .when((F.lower(t) == "bicyclist") & (F.lower(i) == "injured"), F.lit("Bicyclist"))
        .otherwise(F.lit("Other"))
    )


def role_overwritten(
    person_type: str = "person_type", injury: str = "person_injury", role: str = "ped_role"
) -> Column:
    """True when a recorded role is replaced by the Driver rule."""
    t, i, r = F.col(person_type), F.col(injury), F.col(role)
    return F.coalesce(r.isNotNull() & (t == "Occupant") & (i == "Injured") & (r != "Driver"), F.lit(False))


def emotional_status_rules(
    col: str = "emotional_status", person_type: str = "person_type", injury: str = "person_injury"
) -> Column:
    """Rule fill of a null emotional status, comparing type and injury ignoring case."""
    t, i = F.lower(F.col(person_type)), F.lower(F.col(injury))
    rule = F.when((t == "occupant") & (i == "unspecified"), F.lit("Does Not Apply")).when(
        ((t == "occupant") | (t == "pedestrian")) & (i == "injured"), F.lit("Conscious")
    )
    return F.coalesce(F.col(col), rule)


def valid_age(col: str = "person_age", low: float = 0.0, high: float = 91.0) -> Column:
    """The age when it is a number with ``low < age <= high``, else null."""
    c = F.col(col)
    return F.when(c.isNotNull() & ~F.isnan(c) & (c > low) & (c <= high), c)
