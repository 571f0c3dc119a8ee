"""Collect Spark stage metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Row counts summed over all executed stages. Each batch of a cached table counts as one row read."""

    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield stage metrics that are populated when the ``with`` block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = StageMetrics()
    scheduler = jvm_context.dagScheduler()
    status_store = jvm_context.statusStore()
    first_job_id = scheduler.numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, range(first_job_id, scheduler.numTotalJobs()))
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        stage = status_store.lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
