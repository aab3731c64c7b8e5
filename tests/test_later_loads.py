"""Test that incremental loads produce the same stored tables as a single full load."""

from datetime import date, datetime

import pytest

from staycast.operators.relational import has_same_rows
from staycast.plans.ingest import updates
from staycast.sources.versions import current_version, version_names
from staycast.sources.yearly_table import YearlyTable
from tests.awkward import make_edge_case_tables
from tests.support import add_rows, assert_rows_equal, run_in_parallel, stopped_before

OUTPUT_TABLE_BY_JOB = {
    "merge_panel_changes": "panel",
    "refresh_history_features": "features",
    "close_year_labels": "panel",
    "take_in_deliveries": "history",
}


def two_loads():
    """Yield an initial batch, then the final year, corrections, and further changes and notices."""
    late_predicates = {
        "staff_years": lambda row: row["yr"] == 2025
        or (row["seq"] > 600 and row["yr"] > 2020),
        "panel_changes": lambda row: row["change_id"] % 2 == 1,
        "exit_notices": lambda row: row["notice_id"] % 2 == 1,
    }
    tables = make_edge_case_tables()
    for is_second_batch in (False, True):
        yield {
            name: [row for row in tables[name] if is_late(row) == is_second_batch]
            for name, is_late in late_predicates.items()
        }


@pytest.fixture(scope="module")
def outputs(spark, awkward_dir, tmp_path_factory):
    def run_loads(name, root):
        job = getattr(updates, name)
        for batch_id, batch in enumerate(two_loads()):
            new_rows_only = name == "take_in_deliveries"
            job(
                spark,
                add_rows(root / f"in{batch_id * new_rows_only}", **batch),
                f"{root}/twice",
            )
        job(spark, awkward_dir, f"{root}/once")
        return f"{root}/twice", f"{root}/once"

    job_dirs = {name: tmp_path_factory.mktemp(name) for name in OUTPUT_TABLE_BY_JOB}
    return run_in_parallel(
        {
            name: lambda name=name: run_loads(name, job_dirs[name])
            for name in OUTPUT_TABLE_BY_JOB
        }
    )


@pytest.mark.parametrize("job", OUTPUT_TABLE_BY_JOB)
def test_incremental_load_matches_full_load(spark, outputs, job):
    incremental_df, full_df = (
        YearlyTable(spark, f"{path}/{OUTPUT_TABLE_BY_JOB[job]}").read()
        for path in outputs[job].result()
    )
    assert not full_df.filter("yr = 2025").isEmpty()
    assert has_same_rows(incremental_df, full_df)


def test_merge_preserves_changes_and_quarantined_rows_from_earlier_batches(
    spark, tmp_path
):
    def merge_batch(batch_id, employee_ids, op):
        panel = [
            {"seq": 1, "employee_id": emp_id, "yr": 2018 + emp_id}
            for emp_id in employee_ids
        ]
        changes = [
            {
                "change_id": batch_id,
                "employee_id": batch_id,
                "yr": 2018 + batch_id,
                "op": op,
            }
        ]
        changes.append({"change_id": 10 + batch_id})
        data_dir = add_rows(
            tmp_path / str(batch_id), staff_years=panel, panel_changes=changes
        )
        return updates.merge_panel_changes(spark, data_dir, f"{tmp_path}/out")

    merge_batch(1, [0, 1], "delete")
    merge_batch(2, [0, 1], "upsert")
    merged_df = merge_batch(3, [0, 1, 2, 4], "upsert").select("employee_id", "origin")
    assert_rows_equal(
        merged_df, [(0, "kept"), (2, "updated"), (3, "inserted"), (4, "kept")]
    )
    quarantine_df = current_version(spark, f"{tmp_path}/out/quarantine").read("changes")
    assert_rows_equal(quarantine_df.select("change_id"), [(11,), (12,), (13,)])
    assert len(list(tmp_path.glob("out/panel/*/rows/yr=2018"))) == 1


def test_late_arriving_data_updates_history_exactly_once_after_interruption(
    spark, tmp_path
):
    output_dir = f"{tmp_path}/out"
    empty_tables = {"staff_years": [], "panel_changes": [], "exit_notices": []}

    def ingest(data_dir):
        history_df = updates.take_in_deliveries(
            spark, data_dir, output_dir, last_ended_year=2024
        )
        return history_df.select("yr", "perf_change_1", "resigned", "label_filled")

    rows = [
        {"seq": 1, "employee_id": 1, "yr": year, "perf_score": 3.0}
        for year in (2023, 2024)
    ]
    initial_df = ingest(
        add_rows(tmp_path / "first", **empty_tables | {"staff_years": rows})
    )
    assert_rows_equal(initial_df, [(2023, None, 0, True), (2024, 0.0, None, False)])

    notice = {"notice_id": 1, "employee_id": 1, "exit_type": "resignation"}
    notice |= {"exit_date": date(2024, 5, 1), "noticed_at": datetime(2024, 4, 1)}
    late_data = {
        "staff_years": [rows[0] | {"seq": 2, "perf_score": 4.0}],
        "exit_notices": [notice],
    }
    late_dir = add_rows(tmp_path / "second", **empty_tables | late_data)
    with stopped_before("history/v00000002"):
        ingest(late_dir)
    assert has_same_rows(
        YearlyTable(spark, f"{output_dir}/history").read()[initial_df.columns],
        initial_df,
    )
    for _ in range(2):
        assert_rows_equal(
            ingest(late_dir), [(2023, None, 1, True), (2024, -1.0, None, False)]
        )
        assert version_names(spark, f"{output_dir}/history")[-1] == "v00000003"
