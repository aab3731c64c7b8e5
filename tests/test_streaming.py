"""Check that streaming results match batch results regardless of arrival order or batching."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from staycast.jobs import discover_jobs
from staycast.models.learners import BoostedTrees
from staycast.models.risk_model import RiskModel
from staycast.plans.inputs import read_features, read_training_rows
from staycast.sources.files import SharedPath
from staycast.sources.versions import current_version, obsolete_versions
from staycast.streaming import sinks
from staycast.streaming.leave import stream_leave_jump_alerts
from staycast.streaming.panel import stream_panel_upserts, stream_score_staff
from staycast.streaming.runner import TriggerConfig
from tests.awkward import make_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    run_in_parallel,
    to_tuples,
)

INPUTS = {
    "stream_panel_upserts": ["panel_changes"],
    "stream_target_encoding": ["staff_years"],
    "stream_department_leave_rate": ["timesheets"],
    "stream_leave_jump_alerts": ["timesheets"],
    "stream_live_recall": ["exit_notices", "outside_scores"],
    "stream_resignation_windows": ["exit_notices"],
    "stream_risk_watchlist": ["outside_scores", "exit_notices"],
}


def split_into_batches(table_names):
    """Shuffle each table's rows and yield them in a large, a medium and a small batch."""
    rng = random.Random(4)
    tables = make_edge_case_tables()
    shuffled = {
        name: rng.sample(tables[name], len(tables[name])) for name in table_names
    }
    for start, end in [(0, 0.55), (0.55, 0.97), (0.97, 1)]:
        for name, rows in shuffled.items():
            yield {name: rows[int(start * len(rows)) : int(end * len(rows))]}


def delete_last_checkpoint_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def replays(spark, tmp_path_factory):
    def run_with_replays(name, job_dir):
        job = discover_jobs()[name]
        data_dir = str(job_dir / "in")
        output_dir = str(job_dir / "out")
        add_rows(data_dir, **{table: [] for table in INPUTS[name]})
        for batch in split_into_batches(INPUTS[name]):
            add_rows(data_dir, **batch)
            assert_matches_sql(job(spark, data_dir, output_dir), name, data_dir)
            delete_last_checkpoint_commit(output_dir)

    job_dirs = {name: tmp_path_factory.mktemp(name) for name in INPUTS}
    return run_in_parallel(
        {
            name: lambda name=name: run_with_replays(name, job_dirs[name])
            for name in INPUTS
        }
    )


@pytest.mark.parametrize("job", INPUTS)
def test_results_match_sql_after_each_batch_despite_replays(replays, job):
    replays[job].result()


def test_streaming_scores_match_batch_scores(spark, awkward_dir, tmp_path):
    model = RiskModel.fit(
        read_training_rows(spark, awkward_dir), learner=BoostedTrees(n_trees=6)
    )
    model.save(f"{tmp_path}/model")
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for batch in split_into_batches(["staff_years"]):
        add_rows(data_dir, **batch)
        scores_df = stream_score_staff(
            spark, data_dir, output_dir, model_path=f"{tmp_path}/model"
        )
        delete_last_checkpoint_commit(output_dir)
    expected_df = model.predict(
        read_features(spark, awkward_dir, "seq", "resigned").filter("yr > 2022")
    )
    assert_rows_equal(scores_df, to_tuples(expected_df.select(*scores_df.columns)))


def test_alerts_require_jump_above_threshold_and_are_retracted_on_correction(
    spark, tmp_path
):
    def process_timesheets(*timesheets):
        records = [
            {
                "sheet_id": sheet_id,
                "employee_id": 1,
                "month_start": date(2024, month, 1),
                "leave_days": leave_days,
                "scheduled_days": 20,
            }
            for sheet_id, month, leave_days in timesheets
        ]
        data_dir = add_rows(tmp_path / "in", timesheets=records)
        return stream_leave_jump_alerts(spark, data_dir, str(tmp_path / "out"))

    # 11/20 - 18/60 equals the 1/4 threshold exactly, but slightly exceeds it in double precision.
    assert process_timesheets((1, 1, 6), (2, 2, 6), (3, 3, 6), (4, 4, 11)).isEmpty()
    assert_rows_equal(
        process_timesheets((5, 1, 5)), [(1, date(2024, 4, 1), None, 0.55, 17 / 60)]
    )
    assert process_timesheets((6, 2, None)).isEmpty()


def test_invalid_changes_are_quarantined_once_across_batches(spark, tmp_path):
    changes = [
        {"change_id": 1, "yr": 2020, "op": "upsert"},
        {"change_id": 2, "employee_id": 1, "yr": 2020},
    ]
    for _ in range(2):
        data_dir = add_rows(tmp_path / "in", panel_changes=changes)
    assert stream_panel_upserts(
        spark, data_dir, f"{tmp_path}/out", TriggerConfig(max_files=1)
    ).isEmpty()
    quarantine = sinks.UpsertTable.open(spark, f"{tmp_path}/out/quarantine")
    assert current_version(spark, quarantine.root).notes["batch_id"] == 1
    errors_df = quarantine.read().select("change_id", "fault")
    assert_rows_equal(errors_df, [(1, "missing_key"), (2, "unknown_op")])


def test_running_stream_picks_up_new_files_and_allows_concurrent_reads(spark, tmp_path):
    def write_change(record_id):
        change = {
            "change_id": record_id,
            "employee_id": record_id,
            "yr": 2020,
            "op": "upsert",
        }
        return add_rows(tmp_path / "in", panel_changes=[change])

    session = spark.newSession()
    output_dir = f"{tmp_path}/out"
    trigger = TriggerConfig(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_panel_upserts, session, write_change(1), output_dir, trigger
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            write_change(2)
            query.processAllAvailable()
            assert (
                sinks.UpsertTable.open(spark, f"{output_dir}/panel").read().count() == 2
            )
            assert not future.done()
        finally:
            query.stop()
    assert future.result().count() == 2


def test_empty_source_directory_returns_empty_result(spark, tmp_path):
    (tmp_path / "panel_changes.parquet").mkdir()
    assert stream_panel_upserts(spark, str(tmp_path)).isEmpty()


def test_compaction_and_replays_keep_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_FACTOR", 2)
    table = sinks.UpsertTable(spark, str(tmp_path), "key int, value int", keys=["key"])
    expected = {}
    for batch_id, key in enumerate([1, None, 2, None, 1, 3, 2]):
        table.upsert(make_df(spark, table.schema, [(99, -1)]), batch_id)
        table.upsert(make_df(spark, table.schema, [(key, batch_id)]), batch_id)
        assert_rows_equal(table.read(before=batch_id), expected.items())
        expected[key] = batch_id
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(
        table.read(matching=make_df(spark, "key int", [(None,), (7,)])), [(None, 3)]
    )

    active_dirs = {Path(file).parents[1].name for file in table.read().inputFiles()}
    obsolete_dirs = {
        Path(version_dir).name for version_dir in obsolete_versions(spark, table.root)
    }
    assert len(active_dirs) == 3 and obsolete_dirs and not active_dirs & obsolete_dirs


def count_scanned_rows(df):
    """Execute the query and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (scan for scan in scans if "parquet" in scan.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


@pytest.mark.parametrize("history", [40_000, 400_000])
def test_key_lookup_scan_is_bounded_regardless_of_table_size(spark, tmp_path, history):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    schema = "employee_id bigint, yr bigint"
    table = sinks.UpsertTable(
        session, str(tmp_path), schema, ["employee_id", "yr"], period="yr"
    )
    ids_df = session.range(0, history, 1, 1)
    table.upsert(
        ids_df.selectExpr("id div 10 AS employee_id", "2016 + id % 10 AS yr"), 0
    )
    lookup_keys = [(7, 2025), (8, 2025), (9, 2016)]
    matched_df = table.read(1, matching=make_df(session, schema, lookup_keys))
    assert 0 < count_scanned_rows(matched_df) <= len(lookup_keys) * sinks.PAGE_ROWS
    assert_rows_equal(matched_df, lookup_keys)


@pytest.mark.parametrize("job", INPUTS)
def test_later_batches_avoid_directory_listings_and_full_table_scans(
    spark, tmp_path, job
):
    for batch in split_into_batches(INPUTS[job]):
        add_rows(tmp_path / "in", **batch)

    def spy_on(cls, method):
        return mock.patch.object(
            cls, method, autospec=True, side_effect=getattr(cls, method)
        )

    with spy_on(SharedPath, "children") as listing_spy, spy_on(
        sinks.UpsertTable, "read"
    ) as read_spy:
        result_df = discover_jobs()[job](
            spark, f"{tmp_path}/in", f"{tmp_path}/out", TriggerConfig(max_files=1)
        )
    assert_matches_sql(result_df, job, f"{tmp_path}/in")
    listing_counts = Counter(str(call.args[0]) for call in listing_spy.call_args_list)
    assert max(listing_counts.values()) <= 2
    batch_reads = read_spy.call_args_list[:-1]
    full_scan_tables = {
        Path(call.args[0].root).name
        for call in batch_reads
        if "matching" not in call.kwargs
    }
    assert full_scan_tables <= {"encodings", "rates", "recall", "watchlist", "windows"}
