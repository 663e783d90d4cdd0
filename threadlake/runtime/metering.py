"""Collect Spark task metrics for an action."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    """Metrics summed across all tasks."""

    input_bytes: int
    input_rows: int
    shuffled_bytes: int


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> TaskMetrics:
    """Run `action` and sum the stage metrics of its jobs, excluding unrelated concurrent jobs."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        stage
        for stage_id in stage_ids
        if (stage := _get_stage_data(scala_sc, stage_id)) is not None
    ]
    return TaskMetrics(
        input_bytes=sum(stage.inputBytes() for stage in stages),
        input_rows=sum(stage.inputRecords() for stage in stages),
        shuffled_bytes=sum(stage.shuffleWriteBytes() for stage in stages),
    )


def _get_stage_data(scala_sc: JavaObject, stage_id: int) -> JavaObject | None:
    """Return a stage's metrics, or None if the stage is not in the status store.

    Long-running sessions quickly evict skipped stages, which have no metrics anyway.
    """
    try:
        return scala_sc.statusStore().lastStageAttempt(stage_id)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "NoSuchElementException":
            raise
        return None
