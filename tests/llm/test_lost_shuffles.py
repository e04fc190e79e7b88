"""Test that results are unchanged after shuffle output is lost, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from linemill.llm import queries
from tests.support import assert_same_rows, collect_rows


@contextmanager
def losing_shuffles(spark):
    """Unregister all completed map output once per job, and yield the affected job IDs."""
    sc = spark.sparkContext
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    sc._jsc.sc().env().executorId()
                )

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def has_recomputed_stages(spark, job_id: int) -> bool:
    """Return whether the job ran multiple stages, which under AQE implies recomputation."""
    tracker = spark.sparkContext.statusTracker()
    stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
    return sum(bool(stage and stage.numCompletedTasks) for stage in stages) > 1


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.page_articles,
        queries.repeated_passages,
        queries.token_file_index,
        queries.toxicity_scores,
        queries.training_chats,
    ],
)
def test_stage_recomputation_preserves_results(spark, data_dir, query):
    corpus_dir = str(data_dir / "sf0.01")
    expected = collect_rows(query(spark, corpus_dir))
    assert expected
    # Retry because a short job may read its input before the shuffle output is removed.
    for _ in range(5):
        with losing_shuffles(spark) as job_ids:
            assert_same_rows(query(spark, corpus_dir), expected)
        if any(has_recomputed_stages(spark, job_id) for job_id in job_ids):
            return
    pytest.fail("no stage had to be computed again")
