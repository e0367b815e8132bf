"""Trends, rates and vehicle types on small made-up feeds with results worked out by hand."""

import datetime as dt
import math
import os

import pytest

from crashlens import schemas
from crashlens.plans import crash_trends, descriptive, person_audits, vehicle_types
from crashlens.plans.integration import serving_table
from helpers import feed_dir, rows_of

PLACE = {"latitude": 40.75, "longitude": -73.93, "location": "(40.75, -73.93)", "borough": "QUEENS", "zip_code": "11106"}


def test_spellings_of_a_vehicle_type_share_its_most_used_text(spark):
    a, b = "Station Wagon/Sport Utility Vehicle", "SPORT UTILITY / STATION WAGON"
    texts = ["Sedan", "Sedan", "SEDAN ", "4 dr sedan", a, b, "??", "4-door", "Vehicle", None]
    folder = feed_dir(spark, [{"collision_id": i, f"vehicle_type_code_{i % 5 + 1}": t} for i, t in enumerate(texts)])
    got = {r.vehicle_type: (r.label, r.uses) for r in vehicle_types.vehicle_type_normalization(spark, folder).collect()}
    assert got == {
        "Sedan": ("Sedan", 2), "SEDAN ": ("Sedan", 1), "4 dr sedan": ("Sedan", 1), a: (b, 1), b: (b, 1),
        "??": (None, 1), "4-door": ("4-door", 1), "Vehicle": ("Vehicle", 1),
    }


def test_a_crash_counts_once_for_each_vehicle_type(spark):
    folder = feed_dir(
        spark,
        [
            {"collision_id": 1, "vehicle_type_code_1": "Sedan", "vehicle_type_code_2": "SEDAN ", "number_of_persons_injured": 1},
            {"collision_id": 2, "vehicle_type_code_3": "Sedan", "vehicle_type_code_1": "Taxi", "number_of_cyclist_killed": 1},
            {"collision_id": 3, "vehicle_type_code_1": "Sedan"},
            {"collision_id": 4, "vehicle_type_code_1": "Taxi"},
            {"collision_id": 5, "vehicle_type_code_1": "??"},
            {"collision_id": 6},
        ],
    )
    assert rows_of(vehicle_types.vehicle_type_involvement(spark, folder)) == [
        ("Sedan", 3, 0.75, 1, 1, round(1000 / 3, 6)), ("Taxi", 2, 0.5, 0, 1, 500.0),
    ]


def test_factor_odds(spark):
    groups = [(2, 1, "Made-up"), (10, 0, "Made-up"), (8, 1, "Unspecified"), (100, 0, None)]
    rows = [
        {"number_of_persons_killed": killed, "number_of_persons_injured": 1, "contributing_factor_vehicle_2": f, "contributing_factor_vehicle_5": f}
        for n, killed, f in groups
        for _ in range(n)
    ]
    folder = feed_dir(spark, [{"collision_id": i, **r} for i, r in enumerate(rows)] + [{"collision_id": -1, "contributing_factor_vehicle_1": "Made-up"}])
    spread = math.exp(1.96 * math.sqrt(1 / 2 + 1 / 10 + 1 / 8 + 1 / 100))
    assert rows_of(crash_trends.factor_fatality_association(spark, folder)) == [
        ("Made-up", 2, 10, 8, 100, 2.5, round(2.5 / spread, 6), round(2.5 * spread, 6))
    ]


def test_junctions_ignore_street_order_case_and_blanks(spark):
    names = [("A  Street", "b road"), ("B ROAD ", "a street"), ("C", "D"), ("C", " "), ("C", None), ("C", "D"), ("C", "D")]
    years = [2023, 2023, 2023, 2023, 2023, 2024, 2024]
    rows = [
        {"collision_id": i, "crash_date": f"1/1/{y}", "on_street_name": on, "cross_street_name": cross, "number_of_persons_injured": i}
        for i, ((on, cross), y) in enumerate(zip(names, years))
    ]
    folder = feed_dir(spark, rows)
    assert rows_of(crash_trends.persistent_crash_junctions(spark, folder, worst=1)) == [
        ("A STREET", "B ROAD", 1, 1, 2, 1, 0), ("C", "D", 1, 1, 3, 13, 0),
    ]


@pytest.fixture(scope="module")
def located(spark):
    """Two crashes in Queens, a year apart, and one that cleaning removes; residents of two areas."""
    folder = feed_dir(
        spark,
        [
            {"collision_id": 1, "crash_date": "1/5/2023", **PLACE, "number_of_persons_injured": 3},
            {"collision_id": 2, "crash_date": "1/6/2024", "crash_time": "23:10", **PLACE, "number_of_persons_killed": 1},
            {"collision_id": 3, "crash_date": "1/7/2024"},
        ],
    )
    residents = [(1, "Queens", "11106", 2024, 1000), (2, "Queens ", "11107", 2024, None), (3, None, "10001", 2024, 0)]
    spark.createDataFrame(residents, schemas.AREA_POPULATION).write.parquet(os.path.join(folder, "area_population.parquet"))
    return folder


def test_rates_per_resident(spark, located):
    assert rows_of(crash_trends.crash_rate_per_capita(spark, located)) == sorted(
        [
            ("borough", "QUEENS", 2023, 1, 0, None, 0, None, None, None),
            ("borough", "QUEENS", 2024, 1, 1, 1000, 1, 100.0, 100.0, 1),
            ("zip", "11106", 2023, 1, 0, None, 0, None, None, None),
            ("zip", "11106", 2024, 1, 1, 1000, 0, 100.0, 100.0, 1),
            ("zip", "11107", 2024, 0, 0, 0, 1, None, None, None),
            ("zip", "10001", 2024, 0, 0, 0, 0, None, None, None),
        ],
        key=repr,
    )


def test_change_against_the_year_before(spark, located):
    got = {(r.level, r.area, r.month_start): r[3:] for r in crash_trends.year_over_year_change(spark, located).collect()}
    january = dt.date(2024, 1, 1)
    assert len(got) == 3 * 13
    assert got["city", "ALL", january] == (2, 0, 1, 100.0, -100.0, None)
    assert got["borough", "QUEENS", january] == (1, 0, 1, 0.0, -100.0, None)
    assert got["borough", "Unknown", january] == (1, 0, 0, None, None, None)
    assert got["city", "ALL", dt.date(2023, 6, 1)] == (0, 0, 0, None, None, None)


def test_hours_of_a_borough(spark, located):
    got = {(r.borough, r.hour): r[2:] for r in crash_trends.severity_by_hour_and_borough(spark, located).collect()}
    assert set(got) == {("QUEENS", h) for h in range(24)}
    assert got["QUEENS", 10] == (1, 3, 0, 0.75) and got["QUEENS", 23] == (1, 0, 1, 0.25) and got["QUEENS", 0] == (0, 0, 0, 0.0)


def test_casualty_totals(spark):
    folder = feed_dir(spark, [{"collision_id": 1, "number_of_persons_injured": 2, "number_of_cyclist_injured": 1}, {"collision_id": 2}])
    want = [("All", 2, 0), ("Cyclist", 1, 0), ("Motorist", 0, 0), ("Pedestrian", 0, 0)]
    assert rows_of(descriptive.crash_casualty_totals(spark, folder)) == want
    assert rows_of(descriptive.crash_casualty_totals(spark, feed_dir(spark))) == [(u, 0, 0) for u, _, _ in want]


def test_weekday_density(spark):
    injured = [0, 0, 1, 4]
    rows = [{"collision_id": i, "number_of_persons_injured": n} for i, n in enumerate(injured)]
    same = [{"collision_id": 10 + i, "crash_date": "1/2/2024", "number_of_persons_injured": 1} for i in range(3)]
    got = sorted(descriptive.injury_density_by_weekday(spark, feed_dir(spark, rows + same)).collect(), key=lambda r: r.point)
    mean = sum(injured) / 4
    h = math.sqrt(sum((v - mean) ** 2 for v in injured) / 3) * 4**-0.2
    assert len(got) == 100 and {(r.weekday, r.weekday_order) for r in got} == {("Monday", 1)}
    for r in got:
        x = r.point * 4 / 99
        density = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in injured) / (4 * h * math.sqrt(2 * math.pi))
        assert (r.x, r.bandwidth, r.density) == pytest.approx((x, h, density))


def test_age_boxes_and_bands(spark):
    ages = [1.0, 2.0, 3.0, 10.0, 0.0, 92.0, math.nan, None]
    kinds = ["Bicyclist"] * 4 + ["BICYCLIST "] * 4
    rows = [{"unique_id": i, "person_age": a, "person_type": k, "person_injury": "Killed"} for i, (a, k) in enumerate(zip(ages, kinds))]
    folder = feed_dir(spark, persons=rows)
    box = (4, 1.75, 2.5, 4.75, 1.0, 3.0, 1)
    assert rows_of(person_audits.age_box_stats(spark, folder)) == [("person_injury", "Killed", *box), ("person_type", "Bicyclist", *box)]
    assert rows_of(person_audits.age_band_outcomes(spark, folder)) == [
        ("0-9", "bicyclist", 3, 0, 3, 0.0, 1.0), ("10-19", "bicyclist", 1, 0, 1, 0.0, 1.0), ("unknown", "bicyclist", 4, 0, 4, 0.0, 1.0),
    ]
