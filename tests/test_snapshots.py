"""Test that snapshots avoid shuffles without changing results."""

import pytest

from staycast.jobs import discover_jobs
from staycast.plans.ingest.loading import load_panel, snapshot_feeds
from staycast.sources.snapshots import SNAPSHOTS_SETTING
from tests.awkward import make_edge_case_tables
from tests.support import add_rows, assert_matches_sql


def create_session_with_snapshots(spark, data_dir, output_dir):
    snapshot_feeds(spark, data_dir, f"{output_dir}/HR's snapshots")
    session = spark.newSession()
    session.conf.set(SNAPSHOTS_SETTING, f"{output_dir}/HR's snapshots")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def session(spark, awkward_dir, tmp_path_factory):
    return create_session_with_snapshots(
        spark, awkward_dir, tmp_path_factory.mktemp("snapshots")
    )


@pytest.mark.parametrize(
    "job",
    [
        "career_move_features",
        "performance_trend",
        "quarterly_leave_rate_change",
        "rising_risk_employees",
    ],
)
def test_employee_history_jobs_require_no_shuffle(session, awkward_dir, capsys, job):
    result = discover_jobs()[job](session, awkward_dir)
    result.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_matches_sql(result, job, awkward_dir)


@pytest.mark.parametrize("job", ["build_feature_table", "refresh_history_features"])
def test_snapshots_do_not_change_stored_results(session, awkward_dir, job):
    assert_matches_sql(discover_jobs()[job](session, awkward_dir), job, awkward_dir)
    assert not session.catalog.listTables()


def test_stale_snapshot_is_ignored_after_feed_append(spark, tmp_path):
    data_dir = add_rows(tmp_path / "in", **make_edge_case_tables())
    session = create_session_with_snapshots(spark, data_dir, tmp_path)
    add_rows(data_dir, staff_years=[{"seq": 10**6, "employee_id": 555, "yr": 2025}])
    assert_matches_sql(load_panel(session, data_dir), "load_panel", data_dir)
