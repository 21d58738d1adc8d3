"""Collect shuffle metrics from Spark's event log. Unlike the query plan, the log also covers checkpoint jobs."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class ShuffleMetrics(NamedTuple):
    bytes_written: int
    rows_written: int
    rows_read: int
    most_rows_in_a_task: int


def measure_shuffle(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> ShuffleMetrics:
    """Build and run `query`, and aggregate shuffle metrics across all its tasks."""
    task_metrics = [
        event["Task Metrics"]
        for event in _capture_spark_events(spark, query)
        if "Task Metrics" in event
    ]
    write_metrics = [task["Shuffle Write Metrics"] for task in task_metrics]
    rows_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    ]
    return ShuffleMetrics(
        bytes_written=sum(write["Shuffle Bytes Written"] for write in write_metrics),
        rows_written=sum(write["Shuffle Records Written"] for write in write_metrics),
        rows_read=sum(rows_read),
        most_rows_in_a_task=max(rows_read),
    )


def _capture_spark_events(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> list[dict]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            query().collect()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line) for line in Path(log_dir, "log").read_bytes().splitlines()
        ]
