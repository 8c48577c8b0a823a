"""Helpers for capturing Spark event logs and extracting execution metrics."""

import json
import re
from collections import Counter
from contextlib import contextmanager

from tests.support import settings


class EventLog:
    """Reader for the Spark event log in a directory."""

    def __init__(self, folder):
        self._folder = folder

    def events(self):
        """Return all events in chronological order."""
        (path,) = self._folder.glob("events*")
        return [json.loads(line) for line in path.read_bytes().splitlines()]

    def rows_read(self):
        """Return the number of rows read from each input table, summed across all scans."""
        table_by_accumulator_id = {}
        row_counts = Counter()
        for event in self.events():
            if "sparkPlanInfo" in event:
                table_by_accumulator_id.update(
                    _iter_row_count_metrics(event["sparkPlanInfo"])
                )
            elif event["Event"] == "SparkListenerTaskEnd":
                for accumulator in event["Task Info"]["Accumulables"]:
                    if accumulator["ID"] in table_by_accumulator_id:
                        row_counts[table_by_accumulator_id[accumulator["ID"]]] += int(
                            accumulator["Update"]
                        )
        return row_counts

    def rows_shuffled(self):
        """Return the total number of shuffle records written across all tasks."""
        task_metrics = (
            event["Task Metrics"] for event in self.events() if "Task Metrics" in event
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )


@contextmanager
def event_log(spark, folder):
    """Capture Spark events to an empty directory. Read the log only after the context exits."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", sc.applicationAttemptId(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            yield EventLog(folder)
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def _iter_row_count_metrics(node):
    if table_match := re.search(
        r"(\w+)\.parquet\]", node["metadata"].get("Location", "")
    ):
        for metric in node["metrics"]:
            if metric["name"] == "number of output rows":
                yield metric["accumulatorId"], table_match[1]
    for child in node["children"]:
        yield from _iter_row_count_metrics(child)
