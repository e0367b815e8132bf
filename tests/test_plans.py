"""Physical plans: filters reach the scan, no Python in relational jobs, no cartesian product of big inputs."""

import pytest

from crashlens.plans import crash_cleaning, descriptive, integration, person_cleaning


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        crash_cleaning.impute_location_labels,
        person_cleaning.impute_person_labels,
        integration.join_crashes_persons,
        descriptive.counter_outlier_summary,
    ],
)
def test_no_python_evaluation_or_cartesian_product(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_filters_reach_the_current_version_scan(spark, sf0001):
    # Current versions are published before any job filters, so a filter on a
    # non-key column can be pushed into the scan without reviving old versions.
    plan = _plan(descriptive.borough_casualty_sums(spark, sf0001))
    assert "PushedFilters: [IsNotNull(borough)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(descriptive.severity_funnel(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "vehicle_type_code_1" not in scan


def test_sizing_grows_with_the_input():
    from crashlens.session import sizing_options

    small = sizing_options(10 << 20, 8)
    big = sizing_options(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) > 100_000 // 32
