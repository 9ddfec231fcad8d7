"""Referential integrity checks, ID gap detection and table storage statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.operators.keys import find_id_gaps
from tillwatch.sources.executions import executions_by
from tillwatch.sources.inputs import read_table, table_path
from tillwatch.sources.space import get_storage_stats

LARGE_TABLES = (
    "order_header",
    "order_detail",
    "sale_ledger",
    "exec_log",
    "statement_text",
)

# Foreign keys that the reports rely on, as (child table, join key, parent table).
FOREIGN_KEYS = {
    "line_order": ("order_detail", "sales_order_id", "order_header"),
    "order_rate": ("order_header", "currency_rate_id", "currency_rate"),
    "exec_text": ("exec_log", "sql_handle", "statement_text"),
    "text_object": ("statement_text", "object_id", "catalog_objects"),
}


def check_referential_integrity(
    child_df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    """Return one row counting null and dangling foreign keys. Parent keys must be unique."""
    parent_keys = parent_df.select(key, lit(True).alias("known"))
    rows_per_key = col("count")
    is_dangling = col(key).isNotNull() & col("known").isNull()
    return (
        child_df.groupBy(key)
        .count()
        .join(parent_keys, key, "left")
        .agg(
            sum_or_zero(rows_per_key).alias("row_count"),
            sum_or_zero(when(col(key).isNull(), rows_per_key)).alias("null_rows"),
            sum_or_zero(when(is_dangling, rows_per_key)).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_keys"),
        )
    )


def dangling_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null or unmatched key for each relationship in `FOREIGN_KEYS`."""
    reports = []
    for name, (child_table, key, parent_table) in FOREIGN_KEYS.items():
        child_df = read_table(spark, data_dir, child_table)
        if child_table == "exec_log":
            child_df = executions_by(child_df, [key])
        stats = check_referential_integrity(
            child_df, key, read_table(spark, data_dir, parent_table)
        )
        reports.append(stats.select(lit(name).alias("link_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def identity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contiguous range of sale IDs missing from the ledger."""
    gaps = find_id_gaps(read_table(spark, data_dir, "sale_ledger"), "sale_id")
    return gaps.selectExpr("*", "gap_end - gap_start + 1 as missing_count")


def table_space_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LARGE_TABLES
) -> DataFrame:
    """Return the row count, data file count and size in bytes of each given table."""
    return get_storage_stats(
        spark, {name: [table_path(data_dir, name)] for name in tables}
    )
