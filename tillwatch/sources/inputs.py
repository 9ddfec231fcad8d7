"""Batch and streaming readers for the input tables at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import Folder
from tillwatch.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the input tables that exist in `data_dir`, keyed by name."""
    folder = Folder(spark, str(data_dir))
    existing_tables = [name for name in SCHEMAS if folder.holds(f"{name}.parquet")]
    return {name: read_table(spark, data_dir, name) for name in existing_tables}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", table_path(data_dir, name))
    return reader.parquet(escaped_path.removesuffix("parquet") + "{parquet}")
