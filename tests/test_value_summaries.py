"""Value summaries against counts made in plain Python or by DuckDB."""

from collections import Counter

import duckdb
import pytest
from crashlens.plans import neighbours, person_audits, person_cleaning


@pytest.fixture(scope="module")
def clean_rows(spark, sf001):
    return person_cleaning.clean_person_table(spark, sf001).collect()


def test_top_person_values_equal_plain_counts(spark, sf001, clean_rows):
    hidden = {"Does Not Apply", "Unknown"}
    presets = {
        "ped_action": (10, set()),
        "safety_equipment": (8, set()),
        "ped_location": (5, set()),
        "contributing_factor_1": (10, {"Unspecified"}),
        "contributing_factor_2": (10, {"Unspecified"}),
        "bodily_injury": (10, hidden),
        "complaint": (15, hidden | {"None Visible"}),
    }
    want = set()
    for column, (k, excluded) in presets.items():
        rows = [r for r in clean_rows if column != "ped_location" or r.person_type == "Pedestrian"]
        counts = Counter(r[column] for r in rows if r[column] is not None and r[column] not in excluded)
        ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]
        want |= {(column, i, value, n) for i, (value, n) in enumerate(ranked, 1)}
    got = person_audits.top_person_values(spark, sf001).select("column_name", "rank", "value", "persons").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_outcome_shares_equal_plain_counts(spark, sf001, clean_rows):
    pairs, totals = Counter(), Counter()
    for r in clean_rows:
        for given, value in (("safety", r.safety_equipment), ("ejection", r.ejection)):
            if value is not None and r.person_injury is not None:
                pairs[given, value, r.person_injury] += 1
                totals[given, value] += 1
    got = person_audits.outcome_given_equipment_shares(spark, sf001).collect()
    assert {(r.given, r.row_value, r.person_injury): r.persons for r in got} == pairs
    assert all(r.share == pytest.approx(r.persons / totals[r.given, r.row_value]) for r in got)


def test_vote_quality_summarizes_the_votes(spark, sf0001):
    votes = neighbours.knn_borough_vote(spark, sf0001).collect()
    got = {r.column_name: r for r in neighbours.knn_vote_quality(spark, sf0001).collect()}
    assert set(got) == {v.column_name for v in votes}
    for column, row in got.items():
        own = [v for v in votes if v.column_name == column]
        assert row.predictions == len(own)
        assert row.confident == sum(v.confidence > 0.6 for v in own if v.confidence is not None)
        known = [v.confidence for v in own if v.confidence is not None]
        assert row.mean_confidence == pytest.approx(sum(known) / len(known))


def test_top_person_values_read_the_table_once(spark, sf001):
    plan = person_audits.top_person_values(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
