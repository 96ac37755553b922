"""Measure the number of rows that Spark tasks read from files."""

from collections.abc import Callable
from contextlib import suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def measure_rows_read[T](spark: SparkSession, action: Callable[[], T]) -> tuple[T, int]:
    """Run the action and return its result and input row count. A cached batch counts as one row."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    rows_read = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long sessions evict skipped stages from the status store. Those stages read no rows.
        with suppress(Py4JJavaError):
            rows_read += status_store.lastStageAttempt(stage_id).inputRecords()
    return result, rows_read
