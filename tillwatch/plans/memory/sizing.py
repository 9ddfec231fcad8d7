"""Analyze undersized and oversized memory grants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, max_by, struct, when

from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.operators.ordered import with_running_sum
from tillwatch.operators.ranges import RangeBounds
from tillwatch.operators.top import get_top_n
from tillwatch.plans.workload.reports import with_object_names
from tillwatch.sources.executions import RUN_ORDER, STATEMENT_KEY, executions_by
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage


def is_spilling() -> Column:
    """Return whether an execution's required memory exceeds its grant; null if either is null."""
    return col("ideal_kb") > col("grant_kb")


def memory_shortfall() -> Column:
    """Return required minus granted memory for a spilling execution, otherwise null."""
    return when(is_spilling(), col("ideal_kb") - col("grant_kb"))


def is_oversized() -> Column:
    """Return whether an execution's used memory is under half its grant; null if either is null."""
    return col("used_kb") < col("grant_kb") - col("used_kb")


def grant_waste_ranking(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top `count` statements by total unused memory in oversized grants."""
    log = read_table(spark, data_dir, "exec_log").withColumn(
        "unused_kb", when(is_oversized(), col("grant_kb") - col("used_kb"))
    )
    waste_stats = (
        executions_by(log, STATEMENT_KEY, "unused_kb")
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.count("*").alias("runs"),
            F.count("unused_kb").alias("oversized_runs"),
            F.sum("unused_kb").alias("wasted_kb"),
        )
        .filter("oversized_runs > 0")
    )
    sort_order = desc("wasted_kb"), *map(col, STATEMENT_KEY)
    top_statements = stage(
        get_top_n(waste_stats, count, sort_order), "worst-statements"
    )
    handle_lookup = read_table(spark, data_dir, "statement_text").select(
        "sql_handle", "object_id"
    )
    object_ids = stage(
        prefilter_by_keys(handle_lookup, top_statements, "sql_handle"), "their-batches"
    )
    objects = prefilter_by_keys(
        read_table(spark, data_dir, "catalog_objects"), object_ids, "object_id"
    )
    enriched = with_object_names(
        top_statements.join(object_ids, "sql_handle", "left"), objects
    )
    return enriched.select(
        "place", *STATEMENT_KEY, "object_name", "runs", "oversized_runs", "wasted_kb"
    )


def spill_episodes(spark: SparkSession, data_dir: str, min_runs: int = 2) -> DataFrame:
    """Find episodes of consecutive spilling executions and whether the grant changed during each.

    Executions with a null `ideal_kb` or `grant_kb` are ignored. Episodes are identified by the
    statement's running count of non-spilling executions (gaps and islands).
    """
    log = (
        read_table(spark, data_dir, "exec_log")
        .filter("ideal_kb is not null and grant_kb is not null")
        .withColumn("shortfall_kb", memory_shortfall())
    )
    fits_in_memory = col("shortfall_kb").isNull()
    ranges = RangeBounds.sample(log, RUN_ORDER, STATEMENT_KEY)
    return (
        with_running_sum(
            ranges.assign_dropping_copies(log),
            ranges,
            fits_in_memory.cast("int"),
            "episode",
        )
        .filter(~fits_in_memory)
        .groupBy(*STATEMENT_KEY, "episode")
        .agg(
            F.min(struct(*RUN_ORDER)).alias("first"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("runs"),
            F.sum("shortfall_kb").alias("shortfall_kb"),
            (F.min("grant_kb") != F.max("grant_kb")).alias("grant_changed"),
        )
        .filter(col("runs") >= min_runs)
        .selectExpr(
            "first.exec_id as first_exec_id",
            *STATEMENT_KEY,
            "first.ts as started_at",
            "ended_at",
            "runs",
            "shortfall_kb",
            "grant_changed",
        )
    )


def spill_time_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time that each statement loses when it spills to disk.

    Spilling runs are usually larger, so the mean duration of non-spilling runs is a poor baseline.
    Expected duration uses the elapsed-to-CPU time ratio of the statement's non-spilling runs
    instead, and `lost_us` is the excess over that. It is null if no non-spilling run used CPU
    time. Statements that never spilled are omitted.
    """
    log = (
        read_table(spark, data_dir, "exec_log")
        .filter("ideal_kb is not null and grant_kb is not null")
        .withColumn("spilled", is_spilling())
    )
    agg_exprs = (
        "count_if(spilled) as spills",
        "count_if(not spilled) as fits",
        "sum(elapsed_us) filter (where spilled) as spill_us",
        "sum(cpu_us) filter (where spilled) as spill_cpu_us",
        "sum(elapsed_us) filter (where not spilled) as fit_us",
        "sum(cpu_us) filter (where not spilled) as fit_cpu_us",
    )
    lost_time_expr = "spill_us - spill_cpu_us * try_divide(fit_us, fit_cpu_us)"
    return (
        executions_by(log, STATEMENT_KEY, "spilled", "elapsed_us", "cpu_us")
        .groupBy(*STATEMENT_KEY)
        .agg(*map(expr, agg_exprs))
        .filter("spills > 0")
        .selectExpr(
            *STATEMENT_KEY, "spills", "fits", "spill_us", f"{lost_time_expr} as lost_us"
        )
    )


def best_fixed_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fixed grant that would fit the most executions of each statement.

    A grant fits if it is between one and two times the required memory; ties go to the smallest
    grant. If even the best grant fits few runs, the statement is parameter-sensitive and only
    grant feedback can help. `logged_fits` counts how often the actual grant fit. Executions
    without a positive `ideal_kb` are ignored.
    """
    log = (
        read_table(spark, data_dir, "exec_log")
        .filter("ideal_kb > 0")
        .withColumn("fitted", expr("grant_kb between ideal_kb and 2 * ideal_kb"))
    )

    def explode_fit_bounds(runs: DataFrame) -> DataFrame:
        """Emit the inclusive lower and exclusive upper bound of the grants that fit each run."""
        stack_expr = "stack(2, ideal_kb, 1, fitted, 2 * ideal_kb + 1, -1, false) as (kb, step, fitted)"
        return runs.selectExpr(*STATEMENT_KEY, stack_expr)

    fit_deltas = (
        explode_fit_bounds(executions_by(log, STATEMENT_KEY, "ideal_kb", "fitted"))
        .groupBy(*STATEMENT_KEY, "kb")
        .agg(
            F.sum("step").alias("step"),
            count_if(col("step") > 0).alias("runs"),
            count_if("fitted").alias("logged_fits"),
        )
    )
    ranges = RangeBounds.sample(explode_fit_bounds(log), ["kb"], STATEMENT_KEY)
    return (
        with_running_sum(fit_deltas, ranges, col("step"), "fits")
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.sum("runs").alias("runs"),
            max_by("kb", struct("fits", -col("kb"))).alias("best_grant_kb"),
            F.max("fits").alias("best_fits"),
            F.sum("logged_fits").alias("logged_fits"),
        )
    )
