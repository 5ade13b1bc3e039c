"""Measure shuffle, spill and output volume when tables are too large to broadcast."""

from __future__ import annotations

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from vouchlens.operators.lookup import salted_lookup
from vouchlens.queries import QUERIES


@contextmanager
def event_log(spark, log_dir):
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield log_dir / "events"
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()


def count_shuffled_rows(log_path) -> int:
    with log_path.open() as lines:
        task_metrics = filter(
            None, (json.loads(line).get("Task Metrics") for line in lines)
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )


@pytest.fixture(scope="module")
def measured(request, spark, session_with, medium_dir, tmp_path_factory):
    """Run the selected queries and return the output directory and total shuffle, spill and output bytes per query."""
    output_dir = tmp_path_factory.mktemp("volume")

    def write_query_result(name: str) -> None:
        spark.sparkContext.setLocalProperty("query", name)
        session = session_with(
            {
                "spark.sql.autoBroadcastJoinThreshold": "10k",
                "spark.sql.shuffle.partitions": 12,
            }
        )
        QUERIES[name](session, medium_dir).write.parquet(str(output_dir / name))

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "measured" in item.fixturenames
    ]
    with event_log(spark, output_dir) as log_path, ThreadPoolExecutor(7) as pool:
        list(pool.map(write_query_result, query_names))
    query_by_stage, bytes_by_query = {}, Counter()
    with log_path.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                query_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get("query")
            elif metrics := event.get("Task Metrics"):
                bytes_written = (
                    metrics["Output Metrics"]["Bytes Written"]
                    + metrics["Disk Bytes Spilled"]
                )
                bytes_by_query[query_by_stage.get(event["Stage ID"])] += (
                    bytes_written
                    + metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                )
    return output_dir, bytes_by_query


def test_hot_key_detection_does_not_shuffle_every_key(session_with, tmp_path):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": -1})
    left_df = session.range(10).selectExpr("id AS own", "string(id) AS key")
    right_df = session.range(0, 100_000, 1, 2).selectExpr(
        "string(id) AS key", "id AS amount"
    )
    with event_log(session, tmp_path) as log_path:
        assert sorted(
            row.amount
            for row in salted_lookup(left_df, right_df, "key", "own").collect()
        ) == list(range(10))
    assert 100_000 < count_shuffled_rows(log_path) < 110_000
