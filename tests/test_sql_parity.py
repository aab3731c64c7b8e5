"""Check that every job with a SQL file matches DuckDB on sample, edge-case and empty input."""

import pytest

from staycast.jobs import discover_jobs
from staycast.sources.schemas import TABLE_SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.support import SQL_FILES, add_rows, assert_matches_sql, run_in_parallel

JOBS = discover_jobs()

# Input fixture for each run, mapped to session settings that must not affect any result.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {"session.timeZone": "America/New_York"},
    "newcomer_dir": {"ansi.enabled": "false", "autoBroadcastJoinThreshold": "-1"},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return add_rows(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="module")
def newcomer_dir(tmp_path_factory):
    """Edge-case tables for an employer whose data starts after the training and validation years."""
    tables = make_edge_case_tables(seed=6)
    for name in ("staff_years", "outside_scores"):
        tables[name] = [row for row in tables[name] if row["yr"] >= 2024]
    return add_rows(tmp_path_factory.mktemp("newcomer"), **tables)


@pytest.fixture(scope="module", params=SETTINGS)
def outcomes(request, spark):
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in SETTINGS[request.param].items():
        session.conf.set(f"spark.sql.{key}", value)
    tasks = {
        name: lambda job=JOBS[name]: job(session, data_dir).toArrow()
        for name in SQL_FILES
    }
    return data_dir, run_in_parallel(tasks)


@pytest.mark.parametrize("job", SQL_FILES)
def test_job_matches_reference_sql(outcomes, job):
    data_dir, futures = outcomes
    assert_matches_sql(futures[job].result(), job, data_dir)
