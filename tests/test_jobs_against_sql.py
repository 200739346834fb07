"""Check that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dosemart.catalog import get_all_jobs
from dosemart.crosscheck import crosscheck_sql
from tests.comparison import assert_same_rows, connect_duckdb

JOBS = get_all_jobs()
WITH_SQL = [name for name, job in JOBS.items() if crosscheck_sql(job)]
WITHOUT_SQL = [name for name in JOBS if name not in WITH_SQL]

# Jobs whose join strategy depends on table size.
SIZE_DEPENDENT = [
    "analysis_table",
    "corrected_column_report",
    "doses_with_bed_pressure",
    "duplicate_record_report",
    "fact_corrections_merge",
    "facts_by_institution_version",
    "foreign_key_orphans",
    "geography_rollup",
    "lake_publish_by_month",
    "patient_current_upsert",
    "patient_identity_clusters",
    "state_files_against_extract",
    "stream_daily_doses",
    "surrogate_key_star",
]


def check(spark, name, data_dir):
    assert_same_rows(
        JOBS[name](spark, data_dir),
        connect_duckdb(data_dir).sql(crosscheck_sql(JOBS[name])),
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Return a future per selected comparison, run concurrently because a small job leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, tables): pool.submit(
                check, spark, name, request.getfixturevalue(tables)
            )
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", ["small_sample", "odd_rows", "no_rows"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_job_matches_sql_with_skewed_keys_and_no_broadcast(
    spark, skewed_rows, nothing_fits_a_broadcast, name
):
    check(spark, name, skewed_rows)


@pytest.mark.parametrize(
    "name",
    [
        "bed_state_search",
        "bed_daily_occupancy",
        "stream_quality_monitor",
        "reporting_lag",
    ],
)
def test_result_is_independent_of_time_zone_and_ansi_mode(
    spark, odd_rows, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.ansi.enabled": "false",
        }
    )
    check(spark, name, odd_rows)
