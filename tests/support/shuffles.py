"""Measure shuffle volume using Spark's stage metrics."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def measured(spark):
    """Count shuffle records written by the block's jobs, available as ``shuffled_rows`` on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first; they wrote no shuffle records.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    attempts = map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)
    metrics.shuffled_rows = sum(attempt.shuffleWriteRecords() for attempt in attempts)
