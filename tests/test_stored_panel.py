"""Tests for running jobs on a corrected or newly labelled panel instead of the HR source feed."""

import pytest
from pyspark.sql.functions import col, lit

from staycast.models.learners import BoostedTrees
from staycast.plans.features.training_table import build_feature_table
from staycast.plans.ingest.loading import (
    clean_panel,
    load_panel,
    load_panel_files,
    snapshot_feeds,
)
from staycast.plans.ingest.updates import close_year_labels, merge_panel_changes
from staycast.plans.inputs import STORED_PANEL_SETTING, latest_panel_year, read_panel
from staycast.plans.modelling.training import train_attrition_model
from staycast.settings import Split
from staycast.sources.snapshots import SNAPSHOTS_SETTING
from staycast.sources.tables import MissingColumnsError
from tests.awkward import HEADER
from tests.support import add_rows, assert_matches_sql, assert_rows_equal, to_tuples


def create_session(spark, stored_panel_dir):
    session = spark.newSession()
    session.conf.set(STORED_PANEL_SETTING, str(stored_panel_dir))
    return session


@pytest.fixture(scope="module")
def merged(spark, awkward_dir, tmp_path_factory):
    """Return a session configured to read the merged panel, and the merged DataFrame."""
    output_dir = tmp_path_factory.mktemp("merged")
    return create_session(spark, output_dir), merge_panel_changes(
        spark, awkward_dir, str(output_dir)
    )


def test_features_from_merged_panel_match_equivalent_source_feed(
    merged, awkward_dir, tmp_path
):
    session, panel_df = merged
    rows = panel_df.withColumn("seq", lit(1)).toArrow().to_pylist()
    features_df = build_feature_table(session, awkward_dir)
    assert_matches_sql(
        features_df, "build_feature_table", add_rows(tmp_path, staff_years=rows)
    )


def test_stored_panel_missing_column_error_includes_column_name(merged, awkward_dir):
    session, _ = merged
    with pytest.raises(MissingColumnsError, match="monthly_pay"):
        read_panel(session, awkward_dir, "monthly_pay")


def test_snapshots_use_source_feed_when_stored_panel_is_configured(
    spark, merged, awkward_dir, tmp_path
):
    session, _ = merged
    snapshot_feeds(session, awkward_dir, str(tmp_path))
    snapshot_session = spark.newSession()
    snapshot_session.conf.set(SNAPSHOTS_SETTING, str(tmp_path))
    assert_matches_sql(
        load_panel(snapshot_session, awkward_dir), "load_panel", awkward_dir
    )


def test_latest_panel_year_ignores_fully_deleted_year(spark, tmp_path):
    data_dir = add_rows(
        tmp_path / "in",
        staff_years=[
            {"seq": year, "employee_id": 1, "yr": year} for year in (2024, 2025)
        ],
        panel_changes=[{"change_id": 1, "employee_id": 1, "yr": 2025, "op": "delete"}],
    )
    merge_panel_changes(spark, data_dir, f"{tmp_path}/out")
    assert latest_panel_year(create_session(spark, tmp_path / "out"), data_dir) == 2024


def test_model_is_evaluated_on_newly_closed_year_labels(spark, awkward_dir, tmp_path):
    labels_df = close_year_labels(spark, awkward_dir, str(tmp_path)).filter("yr = 2025")
    settings = {"split": Split.testing_on(2025), "trees": BoostedTrees(n_trees=2)}
    predictions_df = train_attrition_model(
        create_session(spark, tmp_path), awkward_dir, **settings
    )
    labels_by_employee = dict(to_tuples(labels_df.select("employee_id", "resigned")))
    test_df = predictions_df.filter(
        (col("yr") == 2025) & col("employee_id").isin(*labels_by_employee)
    )
    assert labels_by_employee
    assert_rows_equal(
        test_df.select("employee_id", "resigned"), labels_by_employee.items()
    )


def test_cleaned_extracts_can_be_used_as_stored_panel(spark, awkward_dir, tmp_path):
    cleaned_df = clean_panel(spark, awkward_dir, str(tmp_path))
    panel_df = load_panel(create_session(spark, tmp_path), awkward_dir)
    assert_rows_equal(panel_df, to_tuples(cleaned_df.select(*panel_df.columns)))


def test_read_panel_deduplicates_export_lines_keeping_last(spark, tmp_path):
    lines = [HEADER, "1,2020,007,A,3,1,250,0", "1,2020,007,B,3,1,250,0"]
    records = [
        {"line_id": i, "file_name": "north", "line_text": line}
        for i, line in enumerate(lines)
    ]
    data_dir = add_rows(tmp_path / "in", export_lines=records)
    load_panel_files(spark, data_dir, f"{tmp_path}/out")
    panel_df = read_panel(
        create_session(spark, tmp_path / "out"), data_dir, "department"
    )
    assert_rows_equal(panel_df, [(1, 2020, "B")])
