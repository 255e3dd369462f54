"""Test that results stay correct when shuffle output is lost mid-run, as on executor failure."""

from __future__ import annotations

import threading
from contextlib import contextmanager

from spanwood.queries import clusters, forests, trees
from tests import brute_force


@contextmanager
def losing_shuffle_output(spark):
    """Report this host as lost to Spark soon after each job starts. Yield the affected job IDs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.005):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                scheduler.workerRemoved("worker", host, "made up for the test")
                affected_job_ids.update(new_job_ids)

    thread = threading.Thread(target=inject_worker_loss)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def get_retried_stages(spark, job_ids) -> list:
    tracker = spark.sparkContext.statusTracker()
    stages = [
        tracker.getStageInfo(id_)
        for job_id in job_ids
        for id_ in tracker.getJobInfo(job_id).stageIds
    ]
    return [stage for stage in stages if stage and stage.currentAttemptId]


def test_counts_positions_and_arbitrary_ranks_are_correct_after_stage_retries(
    spark, odd_tables
):
    queries = (
        forests.forest_round_metrics,
        clusters.single_linkage_dendrogram,
        trees.cut_vertices,
    )
    with losing_shuffle_output(spark) as job_ids:
        for query in queries:
            brute_force.check_query_result(
                query.__name__, query(spark, odd_tables), odd_tables
            )
    assert get_retried_stages(spark, job_ids)
