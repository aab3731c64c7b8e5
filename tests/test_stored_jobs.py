"""Tests for persisted job output, idempotent reruns and recovery from interruptions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from staycast.operators.changes import drop_tombstones
from staycast.operators.encoding import TargetEncoder
from staycast.operators.history import history_features
from staycast.operators.relational import has_same_rows
from staycast.plans.evaluation.cutoffs import choose_cutoff_and_evaluate
from staycast.plans.evaluation.scores import calibrate_scores
from staycast.plans.factors.joint import leaver_profiles
from staycast.plans.features.encodings import backfill_yearly_encodings
from staycast.plans.features.training_table import build_feature_table, impute_missing
from staycast.plans.ingest.loading import clean_panel, load_panel, load_panel_files
from staycast.plans.ingest.updates import (
    close_year_labels,
    merge_panel_changes,
    refresh_history_features,
)
from staycast.plans.inputs import read_panel
from staycast.plans.quality.checks import validate_panel
from staycast.plans.retention.publishing import publish_risk_lists
from staycast.sources.schemas import TABLE_SCHEMAS
from staycast.sources.tables import MissingColumnsError
from staycast.sources.versions import current_version, version_names
from staycast.sources.yearly_table import YearlyTable
from tests.awkward import HEADER
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    stopped_before,
    to_tuples,
)

ALL_COLUMNS = TABLE_SCHEMAS["staff_years"].names


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def write_input_batch(data_dir, **files):
    lines = [(name, text) for name, file_lines in files.items() for text in file_lines]
    records = [
        {"line_id": i, "file_name": f, "line_text": t} for i, (f, t) in enumerate(lines)
    ]
    return add_rows(data_dir, export_lines=records)


@pytest.mark.parametrize(
    ("job", "table"),
    [(clean_panel, "staff_extracts"), (build_feature_table, "staff_years")],
)
def test_job_fails_on_missing_column(spark, awkward_dir, tmp_path, job, table):
    incomplete_table = run_sql(
        f"SELECT * EXCLUDE (department) FROM {table}", awkward_dir
    )
    with pytest.raises(MissingColumnsError, match="department"):
        job(spark, add_rows(tmp_path, **{table: incomplete_table}))


def test_clean_panel_overwrites_output_and_quarantines_null_keys(
    spark, tmp_path, output
):
    # Synthetic data entry errors.
    first_batch = [{"seq": 1, "employee_id": "1", "yr": "2019"}]
    second_batch = [
        {"seq": 2, "employee_id": "2", "yr": "2020"},
        {"seq": 3, "employee_id": " 3.0"},
    ]
    clean_panel(spark, add_rows(tmp_path / "a", staff_extracts=first_batch), output)
    clean_panel(spark, add_rows(tmp_path / "b", staff_extracts=second_batch), output)
    version = current_version(spark, output)
    assert_rows_equal(version.read("panel").select("employee_id", "yr"), [(2, 2020)])
    assert_rows_equal(
        version.read("quarantine").select("seq", "employee_id"), [(3, " 3.0")]
    )


def test_reload_is_idempotent_and_accepts_corrected_file(spark, tmp_path, output):
    # Synthetic files: one with a truncated line, one with a wrong column name in its header.
    north = [HEADER, "1,2020,007,A,3,1,250,0", "1,2020,007,A,3,1,250,0", "2,2020"]
    south = [HEADER.replace("resigned", "left"), "3,2020,7,B,4,2,250,1"]
    panel_table = YearlyTable(spark, f"{output}/panel")
    data_dir = write_input_batch(tmp_path / "both", north=north, south=south)
    for _ in range(2):
        load_panel_files(spark, data_dir, output)
        rejected = current_version(spark, f"{output}/refused")
        assert_rows_equal(
            panel_table.read().select("employee_id", "site_code"), [(1, "007")] * 2
        )
        assert_rows_equal(rejected.read("files"), [("south", ["missing resigned"])])
        expected = [("malformed", north[3]), ("bad_header", south[1])]
        assert_rows_equal(
            rejected.read("lines").select("status", "refused_text"), expected
        )

    load_panel_files(
        spark, write_input_batch(tmp_path / "again", south=[HEADER, south[1]]), output
    )
    rejected = current_version(spark, f"{output}/refused")
    assert_rows_equal(panel_table.read().select("employee_id"), [(1,), (1,), (3,)])
    assert rejected.read("files").isEmpty() and rejected.read("lines").count() == 1


def test_csv_load_preserves_line_order_across_partitions(spark, tmp_path):
    lines = [HEADER, *[f"{i},2020,007,製造,3.5,1,250,0" for i in range(3_000)]]
    (tmp_path / "branch.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    loaded_df = load_panel_files(session, str(tmp_path), csv_path=f"{tmp_path}/*.csv")
    rows = to_tuples(
        loaded_df.orderBy("line_id").select("employee_id", "department", "resigned")
    )
    assert rows == [(i, "製造", 0) for i in range(3_000)]


def test_interrupted_merge_preserves_panel_and_completes_on_restart(
    spark, awkward_dir, output
):
    panel_table = YearlyTable(spark, f"{output}/panel")
    with stopped_before("panel/v00000002"):
        merge_panel_changes(spark, awkward_dir, output)
    assert has_same_rows(
        drop_tombstones(panel_table.read()).drop("origin"),
        load_panel(spark, awkward_dir),
    )

    for _ in range(2):
        merged_df = merge_panel_changes(spark, awkward_dir, output)
        assert_matches_sql(merged_df, "merge_panel_changes", awkward_dir)
        assert version_names(spark, panel_table.root)[-1] == "v00000003"
    invalid_changes_sql = """
        SELECT DISTINCT change_id FROM panel_changes
        WHERE (employee_id + yr IS NOT NULL AND op IN ('upsert', 'delete')) IS NOT TRUE
    """
    quarantine_df = current_version(spark, f"{output}/quarantine").read("changes")
    assert_rows_equal(
        quarantine_df.select("change_id"),
        to_tuples(run_sql(invalid_changes_sql, awkward_dir)),
    )


def test_late_arriving_older_upsert_does_not_undo_delete(spark, tmp_path, output):
    key = {"employee_id": 1, "yr": 2020}

    def merge_change(change_id, op, day):
        change = {
            **key,
            "change_id": change_id,
            "op": op,
            "changed_at": datetime(2026, 1, day),
        }
        tables = {"staff_years": [{**key, "seq": 1}], "panel_changes": [change]}
        return merge_panel_changes(
            spark, add_rows(tmp_path / str(change_id), **tables), output
        )

    assert merge_change(1, "delete", day=5).isEmpty()
    assert merge_change(2, "upsert", day=4).isEmpty()
    assert merge_change(3, "upsert", day=5).first().origin == "updated"


def test_refreshed_features_match_full_rebuild(spark, awkward_dir, output):
    rebuilt_df = history_features(merge_panel_changes(spark, awkward_dir))
    for _ in range(2):
        refresh_history_features(spark, awkward_dir, output)
        stored_df = YearlyTable(spark, f"{output}/features").read()
        assert has_same_rows(stored_df, rebuilt_df.select(*stored_df.columns))


def test_close_year_labels_updates_only_null_labels(spark, awkward_dir, output):
    source_df = read_panel(spark, awkward_dir, *ALL_COLUMNS)
    panel_table = YearlyTable(spark, f"{output}/panel")
    for _ in range(2):
        labels_df = close_year_labels(spark, awkward_dir, output).drop(
            "notice_id", "exit_date"
        )
        existing_labels_df = source_df.select(*labels_df.columns).dropna()
        assert has_same_rows(
            panel_table.read().select(*labels_df.columns),
            existing_labels_df.union(labels_df),
        )
        assert has_same_rows(
            panel_table.read().drop("resigned"), source_df.drop("resigned")
        )
        assert len(version_names(spark, panel_table.root)) == 2


def test_backfill_reprocesses_only_interrupted_year(spark, awkward_dir, output):
    with stopped_before("/2021/"):
        backfill_yearly_encodings(spark, awkward_dir, output)
    resumed_df = backfill_yearly_encodings(spark, awkward_dir, output)
    assert_matches_sql(resumed_df, "backfill_yearly_encodings", awkward_dir)
    attempts = [
        len(version_names(spark, f"{output}/{year}")) for year in range(2018, 2026)
    ]
    assert attempts == [1, 1, 1, 2, 1, 1, 1, 1]


def test_validation_splits_panel_into_passed_and_quarantined_rows(
    spark, awkward_dir, output
):
    violations_df = validate_panel(spark, awkward_dir, output)
    version = current_version(spark, output)
    passed_df = spark.read.parquet(version.path("panel/verdict=passed"))
    quarantined_df = spark.read.parquet(version.path("panel/verdict=quarantined"))
    combined_df = passed_df.union(quarantined_df).drop("broken_rules")
    assert has_same_rows(combined_df, read_panel(spark, awkward_dir, *ALL_COLUMNS))
    assert has_same_rows(
        quarantined_df.select("seq"), violations_df.select("seq").distinct()
    )
    assert has_same_rows(
        version.read("rule_counts"), violations_df.groupBy("rule_name", "yr").count()
    )


def test_risk_lists_are_partitioned_by_site_in_both_formats_after_restart(
    spark, awkward_dir, tmp_path
):
    with stopped_before("v00000001"):
        publish_risk_lists(spark, awkward_dir, str(tmp_path))
    risk_lists_df = publish_risk_lists(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(risk_lists_df, "publish_risk_lists", awkward_dir)
    for fmt in ("parquet", "csv"):
        partition_dirs = list((tmp_path / "v00000002" / fmt).glob("site=*"))
        assert (
            len(partition_dirs) == risk_lists_df.select("site_code").distinct().count()
        )
    first_file = next((tmp_path / "v00000002/csv/site=007").glob("*.csv"))
    assert first_file.read_text(encoding="utf-8").startswith(
        ",".join(risk_lists_df.columns)
    )


def test_stored_encodings_reproduce_test_split_features(spark, awkward_dir, output):
    build_feature_table(spark, awkward_dir, output)
    version = current_version(spark, output)
    columns = ["employee_id", "yr", "site_code_te", "department_te"]
    test_panel_df = load_panel(spark, awkward_dir).filter(col("yr") > 2023)
    encoded_df = TargetEncoder.load(spark, version.path("encodings")).transform(
        test_panel_df
    )
    test_features_df = spark.read.parquet(version.path("features/split=test"))
    assert has_same_rows(encoded_df.select(*columns), test_features_df.select(*columns))


@pytest.mark.parametrize(
    ("job", "sizes"),
    [
        (impute_missing, {"fill_values": 4}),
        (choose_cutoff_and_evaluate, {"cutoffs": 3, "report": 3}),
        (calibrate_scores, {"calibration": 3 * 1001}),
        (leaver_profiles, {"profiles": 4}),
    ],
)
def test_fitted_artifacts_are_persisted(spark, sample_dir, output, job, sizes):
    job(spark, sample_dir, output)
    version = current_version(spark, output)
    assert {table: version.read(table).count() for table in sizes} == sizes
