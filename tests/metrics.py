"""Collect Spark input and shuffle record counts for a block of code."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield totals across the block's stages, keyed by Spark metric name and populated on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    totals = Counter()
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        for name in ("inputRecords", "shuffleWriteRecords", "shuffleReadRecords"):
            totals[name] += getattr(stage, name)()
