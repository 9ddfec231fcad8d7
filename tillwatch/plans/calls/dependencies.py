"""Dependencies between procedures and functions, and detection of unused objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillwatch.operators.graphs import shortest_paths
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranges import RangeBounds
from tillwatch.sources.inputs import read_table


def build_call_edges(log_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return `caller_id` and `callee_id` per SQL batch pair with a logged call between objects."""
    calls_df = log_df.filter("parent_exec_id is not null").selectExpr(
        "parent_exec_id as exec_id", "sql_handle as callee_handle"
    )
    parents_df = log_df.selectExpr(
        "exec_id", "sql_handle as caller_handle"
    ).dropDuplicates(["exec_id"])
    bounds = RangeBounds.sample(calls_df, ["callee_handle"], ["exec_id"])
    handle_pairs_df = (
        lookup_join(calls_df.distinct(), parents_df, bounds).drop("exec_id").distinct()
    )
    object_ids_df = texts_df.filter("object_id is not null").select(
        "sql_handle", "object_id"
    )
    return (
        handle_pairs_df.join(
            object_ids_df.toDF("caller_handle", "caller_id"), "caller_handle"
        )
        .join(object_ids_df.toDF("callee_handle", "callee_id"), "callee_handle")
        .select("caller_id", "callee_id")
    )


def object_call_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of logged object calls, with shortest path length in `hops`.

    This shows the impact of replacing or dropping an object. An object is paired with itself only
    if it is part of a cycle.
    """
    log_df = read_table(spark, data_dir, "exec_log")
    edges_df = build_call_edges(log_df, read_table(spark, data_dir, "statement_text"))
    return shortest_paths(edges_df, "caller_id", "callee_id")


def unused_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List procedures and functions with no logged execution, as candidates for dropping.

    `last_polled_at` is when any of the object's statements was last seen in the cache, if ever. An
    object with a `text_count` of 0 may still have run, as only statement text links it to the log.
    """
    logged_df = read_table(spark, data_dir, "exec_log").selectExpr(
        "sql_handle", "true as has_run"
    )
    polled_df = read_table(spark, data_dir, "statement_counters").select(
        "sql_handle", "polled_at"
    )
    usage_aggs = (
        F.max("has_run").alias("has_run"),
        F.max("polled_at").alias("polled_at"),
    )
    batch_usage_df = (
        logged_df.unionByName(polled_df, allowMissingColumns=True)
        .groupBy("sql_handle")
        .agg(*usage_aggs)
    )
    object_usage_df = (
        read_table(spark, data_dir, "statement_text")
        .join(batch_usage_df, "sql_handle", "left")
        .groupBy("object_id")
        .agg(count("*").alias("text_count"), *usage_aggs)
    )
    objects_df = read_table(spark, data_dir, "catalog_objects")
    return (
        objects_df.join(object_usage_df, "object_id", "left")
        .filter("has_run is null")
        .selectExpr(
            *objects_df.columns,
            "ifnull(text_count, 0) as text_count",
            "polled_at as last_polled_at",
        )
    )
