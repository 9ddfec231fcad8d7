"""Per-statement statistics from the deduplicated execution log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, max_by

from tillwatch.functions.numbers import whole_mean
from tillwatch.operators.ordered import with_row_number
from tillwatch.operators.ranges import RangeBounds
from tillwatch.operators.top import prefilter_top_n, get_top_n
from tillwatch.sources.executions import (
    STATEMENT_KEY,
    executions,
    executions_by,
    run_sort_key,
)
from tillwatch.sources.inputs import read_table

# Maps each measure's name in the counters to its column in the log.
MEASURES = {
    "grant_kb": "grant_kb",
    "used_kb": "used_kb",
    "elapsed_us": "elapsed_us",
    "reads": "logical_reads",
}

_STATISTICS = ("avg", "last", "min", "max")


def resource_columns() -> list[Column | str]:
    """Return the resource usage columns in report order, with times truncated to milliseconds."""
    return [
        *(f"{stat}_grant_kb" for stat in _STATISTICS),
        *(f"{stat}_used_kb" for stat in _STATISTICS),
        "last_ideal_kb",
        *(
            expr(f"{stat}_elapsed_us div 1000 as {stat}_elapsed_ms")
            for stat in _STATISTICS
        ),
        *(f"{stat}_reads" for stat in _STATISTICS),
    ]


def summarize_executions(log: DataFrame) -> DataFrame:
    """Compute each statement's execution count and average, last, min and max resource usage.

    Averages ignore nulls and are truncated. Last values come from the latest execution, even if
    they are null.
    """
    log_columns = [*MEASURES.values(), "ideal_kb"]
    agg_exprs = [
        agg_func(column).alias(f"{stat}_{name}")
        for name, column in MEASURES.items()
        for stat, agg_func in (("avg", whole_mean), ("min", F.min), ("max", F.max))
    ]
    last_values = [
        max_by(column, "position").alias(f"last_{name}")
        for name, column in {**MEASURES, "ideal_kb": "ideal_kb"}.items()
    ]
    return (
        executions_by(log, STATEMENT_KEY, "ts", *log_columns)
        .withColumn("position", run_sort_key())
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.min("ts").alias("first_seen"),
            F.count("*").alias("execution_count"),
            *last_values,
            *agg_exprs,
        )
        .select(*STATEMENT_KEY, "first_seen", "execution_count", *resource_columns())
    )


def execution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log into per-statement execution counts and memory, time and read statistics."""
    return summarize_executions(read_table(spark, data_dir, "exec_log"))


def elapsed_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact elapsed time percentiles per statement using the nearest-rank method.

    To avoid skew, a very frequent statement is ranked across several ranges instead of in one task.
    """
    log = read_table(spark, data_dir, "exec_log")
    ranges = RangeBounds.sample(log, ["elapsed_us", "exec_id"], STATEMENT_KEY)
    ranked = with_row_number(
        ranges.assign_dropping_copies(log), ranges, "position", "runs"
    )
    rank_conditions = {
        percent: f"position = (runs * {int(percent)} + 99) div 100"
        for percent in percents
    }
    return (
        ranked.filter(" or ".join(rank_conditions.values()))
        .groupBy(*STATEMENT_KEY, "runs")
        .agg(
            *(
                expr(f"max(if({cond}, elapsed_us, null)) as p{p}_us")
                for p, cond in rank_conditions.items()
            )
        )
    )


def slowest_executions(
    spark: SparkSession, data_dir: str, count: int = 1000
) -> DataFrame:
    """Return the top `count` executions by elapsed time, slowest first."""
    candidates = prefilter_top_n(
        read_table(spark, data_dir, "exec_log"), "elapsed_us", "exec_id", count
    )
    runs = executions(candidates, "ts", *STATEMENT_KEY, "elapsed_us")
    return get_top_n(runs, count, [desc("elapsed_us"), col("exec_id")])


def statement_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct statements found in the log or the polled counters."""
    logged = read_table(spark, data_dir, "exec_log").select(*STATEMENT_KEY)
    polled = read_table(spark, data_dir, "statement_counters").select(*STATEMENT_KEY)
    return logged.union(polled).distinct()
