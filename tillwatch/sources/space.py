"""Row counts and storage sizes of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

_MEASURES = ("row_count", "file_count", "stored_bytes")


def get_storage_stats(
    spark: SparkSession, tables: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return row, file and byte counts per table. `tables` maps names to files or directories.

    Row counts come from the Parquet footers and sizes from the file listing, so no column data
    is read. Marker and checksum files are excluded.
    """
    stats_dfs = []
    for name, paths in tables.items():
        table_name = lit(name).alias("table_name")
        table_df = spark.read.schema(StructType()).parquet(*paths)
        files_df = spark.read.format("binaryFile").load(list(paths))
        stats_dfs.append(table_df.agg(table_name, count("*").alias("row_count")))
        stats_dfs.append(
            files_df.select(
                table_name,
                lit(1).alias("file_count"),
                col("length").alias("stored_bytes"),
            )
        )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), stats_dfs
    )
    return combined_df.groupBy("table_name").agg(
        *(coalesce(F.sum(measure), lit(0)).alias(measure) for measure in _MEASURES)
    )
