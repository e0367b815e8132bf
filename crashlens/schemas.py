"""Declared schemas of the feeds and of the tables the jobs publish.

Feeds are always read with these schemas, never with inferred types, so a
changed file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight casualty counters, in feed order.
COUNTERS = [
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
]
CRASH_FACTORS = [f"contributing_factor_vehicle_{i}" for i in range(1, 6)]
VEHICLE_TYPES = [f"vehicle_type_code_{i}" for i in range(1, 6)]
STREETS = ["on_street_name", "cross_street_name", "off_street_name"]
# The eight location fields of a crash.
LOCATION_FIELDS = ["borough", "zip_code", "latitude", "longitude", "location", *STREETS]

PERSON_LABELS = [
    "ejection",
    "emotional_status",
    "bodily_injury",
    "position_in_vehicle",
    "complaint",
]


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()

CRASH_REPORTS = _fields(
    [
        ("collision_id", L),
        ("crash_date", S),
        ("crash_time", S),
        ("borough", S),
        ("zip_code", S),
        ("latitude", D),
        ("longitude", D),
        ("location", S),
        ("on_street_name", S),
        ("cross_street_name", S),
        ("off_street_name", S),
        *[(c, I) for c in COUNTERS],
        *[(c, S) for c in CRASH_FACTORS],
        *[(c, S) for c in VEHICLE_TYPES],
        ("received_at", TS),
    ]
)

PERSON_REPORTS = _fields(
    [
        ("unique_id", L),
        ("collision_id", L),
        ("crash_date", S),
        ("crash_time", S),
        ("person_id", S),
        ("person_type", S),
        ("person_injury", S),
        ("vehicle_id", S),
        ("person_age", D),
        ("ejection", S),
        ("emotional_status", S),
        ("bodily_injury", S),
        ("position_in_vehicle", S),
        ("safety_equipment", S),
        ("ped_location", S),
        ("ped_action", S),
        ("complaint", S),
        ("ped_role", S),
        ("contributing_factor_1", S),
        ("contributing_factor_2", S),
        ("person_sex", S),
        ("received_at", TS),
    ]
)

SEARCH_PHRASES = _fields([("phrase_id", L), ("text", S)])

_LIST = ArrayType(StringType(), True)
REPORT_REQUESTS = _fields(
    [
        ("request_id", L),
        ("start_day", I),
        ("end_day", I),
        ("boroughs", _LIST),
        ("zip_codes", _LIST),
        ("on_streets", _LIST),
        ("cross_streets", _LIST),
        ("person_types", _LIST),
        ("sexes", _LIST),
        ("ages", ArrayType(IntegerType(), True)),
        ("injuries", _LIST),
        ("safety_groups", _LIST),
        ("ejections", _LIST),
        ("emotional_statuses", _LIST),
        ("bodily_injuries", _LIST),
        ("ped_actions", _LIST),
        ("ped_roles", _LIST),
        ("vehicle_types", _LIST),
        ("factors", _LIST),
        ("persons_injured", I),
        ("persons_killed", I),
        ("pedestrians_injured", I),
        ("pedestrians_killed", I),
    ]
)

# Clean crash table: the feed with date and time merged into one timestamp.
CLEAN_CRASH_COLUMNS = [
    "collision_id",
    "crash_datetime",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "location",
    *STREETS,
    *COUNTERS,
    *CRASH_FACTORS,
    *VEHICLE_TYPES,
]
CLEAN_CRASHES = _fields(
    [
        ("collision_id", L),
        ("crash_datetime", TS),
        ("borough", S),
        ("zip_code", S),
        ("latitude", D),
        ("longitude", D),
        ("location", S),
        *[(c, S) for c in STREETS],
        *[(c, I) for c in COUNTERS],
        *[(c, S) for c in CRASH_FACTORS],
        *[(c, S) for c in VEHICLE_TYPES],
    ]
)

CLEAN_PERSON_COLUMNS = [
    "unique_id",
    "collision_id",
    "crash_datetime",
    "person_type",
    "person_injury",
    "person_age",
    "ejection",
    "emotional_status",
    "bodily_injury",
    "position_in_vehicle",
    "safety_equipment",
    "ped_location",
    "ped_action",
    "complaint",
    "ped_role",
    "contributing_factor_1",
    "contributing_factor_2",
    "person_sex",
]

AREA_POPULATION = "area_id bigint, borough string, zip_code string, year int, population bigint"
