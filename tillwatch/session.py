"""Helpers for creating and configuring a Spark session and reading its parallelism."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Above 2000 shuffle partitions, Spark would otherwise average the block sizes and hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site costs about a millisecond per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillwatch").config(
        map=_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a `with` block, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
