"""File layout that enables data skipping for selective reads."""

from __future__ import annotations

from pyspark.sql import DataFrame


def cluster_by(df: DataFrame, column: str, tie_breaker: str) -> DataFrame:
    """Range-partition and sort so each file, row group and page covers a narrow range of `column`.

    Filters on that column can then skip data using Parquet min/max statistics. `tie_breaker`
    spreads a very common value over several files.
    """
    return df.repartitionByRange(column, tie_breaker).sortWithinPartitions(
        column, tie_breaker
    )
