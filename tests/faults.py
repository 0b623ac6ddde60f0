"""Fault injection helpers that simulate executor loss in a local Spark session."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import assert_rows, collect_rows

_MAX_ATTEMPTS = 10


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, pause: float = 0.5
) -> Iterator[set[int]]:
    """Repeatedly drop all shuffle output, forcing Spark to recompute it.

    Yields the IDs of the affected Spark jobs. Each job is affected at most once, because Spark
    aborts a stage that fails repeatedly.
    """
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    affected_job_ids = set()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.01):
            active_job_ids = tracker.getActiveJobsIds()
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                affected_job_ids.update(active_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                stop_event.wait(pause)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
    future.result()


def has_retried_stage(spark: SparkSession, job_ids: set[int]) -> bool:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, job_ids))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return any(stage.currentAttemptId for stage in stages)


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that the job returns the same rows with and without shuffle output loss.

    A run that triggers no stage retry is inconclusive, so it is repeated with shorter pauses
    to change the timing of the injected faults.
    """
    baseline_rows = collect_rows(job(spark, data_dir))
    assert baseline_rows
    for attempt in range(_MAX_ATTEMPTS):
        with losing_shuffle_output(spark, pause=0.5 / 2**attempt) as affected_job_ids:
            assert_rows(job(spark, data_dir), baseline_rows)
        if has_retried_stage(spark, affected_job_ids):
            return
    raise AssertionError("no loss made Spark repeat a stage")
