"""Corpus jobs return the same rows after a simulated executor loss drops their shuffle output."""

import os
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from staycast.llm import jobs
from tests.support import assert_rows_equal, to_tuples

SHUFFLING_JOBS = [
    jobs.exact_copies,
    jobs.language_model_scores,
    jobs.repeated_span_removal,
    jobs.common_line_removal,
    jobs.document_shards,
    jobs.jaccard_components,
]


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output once per job, while one of its stages is running."""
    status_tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_jobs = set()
    stop_event = threading.Event()

    def get_stages(job_id):
        return filter(
            None,
            map(
                status_tracker.getStageInfo, status_tracker.getJobInfo(job_id).stageIds
            ),
        )

    def has_partially_complete_stage():
        """Check live task counts. The status tracker lags by 100 ms and can miss a whole stage."""
        active_stages = status_store.activeStages()
        stage_data = map(active_stages.apply, range(active_stages.size()))
        return any(
            stage.numCompleteTasks() and stage.numActiveTasks() for stage in stage_data
        )

    def inject_shuffle_loss():
        while not stop_event.wait(0.002):
            for job_id in set(status_tracker.getActiveJobsIds()) - affected_jobs:
                if has_partially_complete_stage() or any(
                    stage.numActiveTasks for stage in get_stages(job_id)
                ):
                    map_output_tracker.removeOutputsOnExecutor("driver")
                    affected_jobs.add(job_id)

    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    injection_future.result()
    assert any(
        stage.currentAttemptId
        for job_id in affected_jobs
        for stage in get_stages(job_id)
    )


@pytest.mark.parametrize("job", SHUFFLING_JOBS, ids=lambda job: job.__name__)
def test_stage_retries_do_not_change_results(spark, job):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
    expected = to_tuples(job(spark, data_dir))

    # With more tasks than cores, some read the original shuffle files and some the recomputed ones.
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 3
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    with losing_shuffles(session):
        actual = to_tuples(job(session, data_dir))
    assert_rows_equal(actual, expected)
