"""Scratch space for intermediate data, kept on shared storage so it survives executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import Folder

_scope: ContextVar[str] = ContextVar("scratch_scope", default="tillwatch")


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillwatch-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{_scope.get()}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within a `with` block, and delete it on exit.

    DataFrames are lazy and may read from this directory, so consume them inside the block.
    """
    scope_dir = f"tillwatch-{uuid.uuid4().hex}"
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        Folder(spark, get_scratch_root(spark)).remove(scope_dir)


def stage(
    rows: DataFrame, label: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Write `rows` to the scratch directory with the given writer options, and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics for join planning.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block, keeping the lineage to recompute lost partitions.

    Unlike `stage`, this leaves no files behind, which suits micro-batches of a long-running stream.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
