import itertools
import json
import os
from pathlib import Path

import pytest

from tests.support import write_tables
from tillwatch.operators.ranges import MIN_ROWS_SETTING
from tillwatch.session import build_session
from tillwatch.sources.stored import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Split even the small test groups into ranges, as large groups would be.
            MIN_ROWS_SETTING: "1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": str(tmp_path_factory.mktemp("executor")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def given(tmp_path):
    """Write input tables from rows and return their directory. Later calls append new files."""
    return lambda **tables: write_tables(tmp_path / "in", **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def rows_read(spark, tmp_path_factory):
    """Call a function and count the rows output by its Parquet scans, using the Spark event log."""

    def find_scan_metric_ids(node):
        if node["nodeName"].startswith("Scan parquet"):
            metric_ids = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            yield metric_ids["number of output rows"]
        for child in node["children"]:
            yield from find_scan_metric_ids(child)

    def count_rows_read(action):
        log_dir = tmp_path_factory.mktemp("events")
        context = spark._jsc.sc()
        jvm = spark._jvm
        conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        logs = (path.read_text() for path in log_dir.rglob("events_*"))
        events = [json.loads(line) for log in logs for line in log.splitlines()]
        plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
        metric_ids = {
            metric_id for plan in plans for metric_id in find_scan_metric_ids(plan)
        }
        tasks = [
            event["Task Info"]
            for event in events
            if event["Event"] == "SparkListenerTaskEnd"
        ]
        updates = [update for task in tasks for update in task["Accumulables"]]
        return sum(
            int(update["Update"]) for update in updates if update["ID"] in metric_ids
        )

    return count_rows_read


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Fail the n-th subsequent commit to any stored table, after its files are written."""

    def inject_failure(n):
        call_counter = itertools.count(1)

        def publish_or_fail(table, version):
            if next(call_counter) == n:
                raise SimulatedJobFailure("stopped on purpose")
            original_publish(table, version)

        monkeypatch.setattr(Table, "_publish", publish_or_fail)

    original_publish = Table._publish
    return inject_failure
