"""Collect per-task metrics for an action from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Metrics for one task. ``memory`` is the peak execution memory in bytes (sorts, aggregations and joins)."""

    memory: int
    rows_from_shuffle: int
    rows_written: int
    rows_read: int


def capture_tasks(spark: SparkSession, action: Callable[[], object]) -> list[Task]:
    """Run the action with a dedicated event log and return the metrics for each task."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as tmp_dir:
        log_dir = Path(tmp_dir)
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with (log_dir / "tasks").open() as log_file:
            metrics = [
                event["Task Metrics"]
                for event in map(json.loads, log_file)
                if "Task Metrics" in event
            ]
    return [
        Task(
            task["Peak Execution Memory"],
            task["Shuffle Read Metrics"]["Total Records Read"],
            task["Output Metrics"]["Records Written"],
            task["Input Metrics"]["Records Read"],
        )
        for task in metrics
    ]
