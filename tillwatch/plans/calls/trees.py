"""Cost rollups for nested calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillwatch.operators.graphs import with_roots
from tillwatch.sources.executions import executions
from tillwatch.sources.inputs import read_table


def aggregate_direct_calls(log_df: DataFrame) -> DataFrame:
    """Return each logged execution that made calls, with the count and cost of its direct calls."""
    nested_df = log_df.filter("parent_exec_id is not null")
    direct_calls_df = (
        executions(nested_df, "parent_exec_id", "cpu_us", "logical_reads")
        .groupBy(col("parent_exec_id").alias("exec_id"))
        .agg(
            count("*").alias("calls"),
            F.sum("cpu_us").alias("called_cpu_us"),
            F.sum("logical_reads").alias("called_reads"),
        )
    )
    own_cost_df = log_df.select(
        "exec_id", "parent_exec_id", "sql_handle", "cpu_us", "logical_reads"
    )
    return own_cost_df.dropDuplicates(["exec_id"]).join(direct_calls_df, "exec_id")


def call_tree_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the cost of nested calls, at any depth, to their root execution.

    An execution whose parent was never logged is treated as a root. Executions in or below a cycle
    are excluded, as are roots with no calls. Calls are pre-aggregated by caller, so only callers
    are traced to their roots and a caller with high fan-out is a single row.
    """
    log_df = read_table(spark, data_dir, "exec_log")
    tree_df = with_roots(aggregate_direct_calls(log_df), "exec_id", "parent_exec_id")

    def root_value_sql(column: str) -> str:
        return f"max(if(depth = 0, {column}, null))"

    agg_exprs = (
        f"{root_value_sql('sql_handle')} as sql_handle",
        "sum(calls) as nested_count",
        "int(max(depth) + 1) as max_depth",
        f"{root_value_sql('cpu_us')} as own_cpu_us",
        f"{root_value_sql('cpu_us')} + sum(called_cpu_us) as tree_cpu_us",
        f"{root_value_sql('logical_reads')} + sum(called_reads) as tree_reads",
    )
    return tree_df.groupBy(col("root").alias("root_exec_id")).agg(*map(expr, agg_exprs))
