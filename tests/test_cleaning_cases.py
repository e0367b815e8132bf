"""Hand-worked cases for the cleaning steps, on small made-up feeds (all rows invented for the tests)."""

import datetime as dt

from crashlens.plans import crash_audits, crash_cleaning, integration, person_cleaning
from helpers import feed_dir

T0 = dt.datetime(2024, 1, 1, 12, 0)


def _crash(cid, lat=40.7, lon=-73.9, **kw):
    return {"collision_id": cid, "latitude": lat, "longitude": lon, "location": f"({lat}, {lon})", **kw}


def test_geo_filters_keep_box_edges_and_drop_zero_points(spark):
    d = feed_dir(spark, crashes=[_crash(1, 0.0, 0.0), _crash(2, 0.0, -73.9), _crash(3, 40.4774, -74.2591), _crash(4, None, None, location=None, borough="QUEENS")])
    kept = {r.collision_id for r in crash_cleaning.impute_location_labels(spark, d).collect()}
    assert kept == {3}
    audit = {r.rule: (r.removed, r.remaining) for r in crash_audits.crash_retention_audit(spark, d).collect()}
    assert audit == {"no_location": (0, 4), "no_coordinates": (1, 3), "zero_point": (1, 2), "outside_box": (1, 1)}


def test_location_fill_takes_lowest_id_known_value(spark):
    rows = [_crash(1, borough="QUEENS"), _crash(2, borough="BRONX"), _crash(3, borough="BRONX"), _crash(4)]
    rows.append(_crash(5, 40.8, -73.8))  # alone at its point: no donor
    d = feed_dir(spark, crashes=rows)
    got = {r.collision_id: (r.borough, r.borough_filled) for r in crash_cleaning.impute_location_labels(spark, d).collect()}
    assert got == {1: ("QUEENS", False), 2: ("BRONX", False), 3: ("BRONX", False), 4: ("QUEENS", True), 5: (None, False)}


def test_zip_text_cleanup_and_defaults(spark):
    rows = [_crash(1, zip_code=" 11201.0 "), _crash(2, zip_code="  "), _crash(3, 40.6, -73.8, zip_code=None)]
    d = feed_dir(spark, crashes=rows)
    got = {r.collision_id: (r.borough, r.zip_code) for r in crash_cleaning.clean_crash_table(spark, d).collect()}
    assert got == {1: ("Unknown", "11201"), 2: ("Unknown", "11201"), 3: ("Unknown", "-1")}


def test_streets_and_totals(spark):
    rows = [
        _crash(1, off_street_name="X"),
        _crash(2, cross_street_name="Y", off_street_name="X"),
        _crash(3, number_of_pedestrians_injured=1, number_of_motorist_injured=2),
        _crash(4, number_of_persons_injured=5, number_of_pedestrians_injured=0, number_of_cyclist_injured=0, number_of_motorist_injured=0),
    ]
    d = feed_dir(spark, crashes=rows)
    streets = {r.collision_id: (r.on_street_name, r.cross_street_name, r.off_street_name) for r in crash_cleaning.fill_street_names(spark, d).collect()}
    assert streets[1] == ("X", "No Cross Street", "X")
    assert streets[2] == ("Unknown Street", "Y", "X")
    totals = {r.collision_id: r.number_of_persons_injured for r in crash_cleaning.fill_casualty_totals(spark, d).collect()}
    assert totals[3] == 3 and totals[4] == 5


def test_factor_lookup_is_applied_once(spark):
    rows = [_crash(i, contributing_factor_vehicle_1=v) for i, v in enumerate(["Illnes", "Illness", "80", "Unspecified", None], start=1)]
    d = feed_dir(spark, crashes=rows)
    got = {r.collision_id: r.contributing_factor_vehicle_1 for r in crash_cleaning.standardize_crash_factors(spark, d).collect()}
    assert got == {1: "Illness", 2: "Driver Impairment", 3: "Other/Unspecified", 4: "Unspecified", 5: None}


def test_latest_version_wins_and_copies_count_once(spark):
    rows = [
        _crash(1, borough="QUEENS", received_at=T0),
        _crash(1, borough="BRONX", received_at=T0 + dt.timedelta(days=3)),
        _crash(1, borough="BRONX", received_at=T0 + dt.timedelta(days=3)),
    ]
    d = feed_dir(spark, crashes=rows)
    got = crash_cleaning.impute_location_labels(spark, d).collect()
    assert [(r.collision_id, r.borough) for r in got] == [(1, "BRONX")]


def _person(uid, cid=1, **kw):
    return {"unique_id": uid, "collision_id": cid, "person_type": "Occupant", "person_injury": "Unspecified", **kw}


def test_roles_safety_and_factors(spark):
    persons = [
        _person(1, person_injury="Injured", ped_role="Passenger", safety_equipment=None, contributing_factor_1="Texting", contributing_factor_2="Glare"),
        _person(2, person_type="Bicyclist", person_injury="Killed", safety_equipment="-", contributing_factor_1="Texting", contributing_factor_2="Texting"),
        _person(3, person_type="bicyclist", person_injury="INJURED", safety_equipment="Lap Belt", contributing_factor_1="Illnes"),
        _person(4, person_type="Pedestrian", safety_equipment="Cape"),  # an unlisted label
    ]
    d = feed_dir(spark, persons=persons)
    roles = {r.unique_id: (r.ped_role, r.overwritten) for r in person_cleaning.derive_person_role(spark, d).collect()}
    assert roles == {1: ("Driver", True), 2: ("Other", False), 3: ("Bicyclist", False), 4: ("Pedestrian", False)}
    safety = {r.unique_id: r.safety_equipment for r in person_cleaning.group_safety_equipment(spark, d).collect()}
    assert safety == {1: "No Equipment", 2: "No Equipment", 3: "Seat Belt", 4: None}
    factors = {r.unique_id: r.contributing_factor for r in person_cleaning.combine_person_factors(spark, d).collect()}
    assert factors == {1: "Distraction& Environment", 2: "Distraction", 3: "Unspecified", 4: "Unspecified"}


def test_age_nulling_and_draws(spark):
    ages = [-1.0, 0.0, 1.0, 91.0, 92.0, 9999.0, float("nan"), None]
    persons = [_person(i, person_age=a) for i, a in enumerate(ages, start=1)]
    d = feed_dir(spark, persons=persons)
    got = {r.unique_id: (r.person_age, r.imputed) for r in person_cleaning.impute_person_age(spark, d).collect()}
    assert got[3] == (1.0, False) and got[4] == (91.0, False)
    for uid in (1, 2, 5, 6, 7, 8):
        age, imputed = got[uid]
        assert imputed and age in (1.0, 91.0)


def test_group_draws_leave_donorless_groups_to_the_mode(spark):
    persons = [
        _person(1, ejection="A"), _person(2, ejection="A"), _person(3, ejection="B"), _person(4, ejection="B"),
        _person(5, person_type="Pedestrian", ejection=None),  # its group has no donors
    ]
    d = feed_dir(spark, persons=persons)
    got = {r.unique_id: r.ejection for r in person_cleaning.impute_person_labels(spark, d).collect()}
    assert got == {1: "A", 2: "A", 3: "B", 4: "B", 5: "A"}


def test_reconciliation_and_removal(spark):
    crashes = [_crash(1, number_of_persons_injured=2, number_of_persons_killed=0), _crash(2, number_of_persons_injured=1, number_of_persons_killed=0)]
    persons = [_person(10, 1, person_injury="Injured"), _person(11, 1), _person(12, 2, person_injury="Injured"), _person(13, None)]
    d = feed_dir(spark, crashes=crashes, persons=persons)
    recon = {r.collision_id: (r.injured_diff, r.both_match) for r in integration.reconcile_casualty_counts(spark, d).collect()}
    assert recon == {1: (-1, False), 2: (0, True)}
    kept = {r.unique_id for r in integration.drop_inconsistent_crashes(spark, d).collect()}
    assert kept == {12}


def test_key_overlap_example(spark):
    crashes = [_crash(i) for i in (1, 2, 3)]
    persons = [_person(10, 2), _person(11, 2), _person(12, 3), _person(13, 4), _person(14, None)]
    d = feed_dir(spark, crashes=crashes, persons=persons)
    r = integration.crash_person_key_overlap(spark, d).collect()[0]
    assert (r.common, r.crash_only, r.person_only, r.match_rate_pct) == (2, 1, 1, 66.67)
    assert (r.crash_null_keys, r.person_null_keys) == (0, 1)


def test_summaries_keep_their_rows_without_values(spark):
    from crashlens.plans import descriptive, person_audits

    # made-up feeds: one counter is ever known, and no person has an age
    feed = feed_dir(spark, [_crash(i, number_of_persons_injured=i) for i in range(4)], [_person(1), _person(2)])
    counters = {r.counter: r for r in descriptive.counter_outlier_summary(spark, feed).collect()}
    assert len(counters) == 8
    assert (counters["number_of_persons_injured"].n, counters["number_of_persons_injured"].mean) == (4, 1.5)
    silent = counters["number_of_cyclist_killed"]
    assert (silent.n, silent.mean, silent.q1, silent.outliers, silent.outlier_pct) == (0, None, None, 0, None)
    (ages,) = person_audits.age_iqr_outliers(spark, feed).collect()
    assert tuple(ages) == (None, None, None, None, None, 0, 0.0, [], [])
