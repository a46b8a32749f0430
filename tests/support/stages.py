"""Helpers for collecting Spark metrics from the stages that an action runs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    return list(
        map(
            store.lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.shuffleWriteRecords() for stage in collect_stages(spark, action))


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in collect_stages(spark, action))
