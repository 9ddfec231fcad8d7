"""Streaming aggregations over the execution log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from tillwatch.functions.measures import Measure
from tillwatch.functions.numbers import sum_or_zero
from tillwatch.operators.top import latest_struct
from tillwatch.plans.memory.sizing import is_oversized, memory_shortfall
from tillwatch.sources.executions import STATEMENT_KEY
from tillwatch.sources.stored import LoadId
from tillwatch.streaming.runs import StreamRun

_COUNTERS = (
    Measure("first_seen", "min", "ts"),
    Measure("last_seen", "max", "ts"),
    Measure("execution_count", "sum", "1L"),
    Measure("total_elapsed_us", "sum", "elapsed_us"),
    Measure("total_reads", "sum", "logical_reads"),
    Measure("min_grant_kb", "min", "grant_kb"),
    Measure("max_grant_kb", "max", "grant_kb"),
)
_LAST_VALUE_COLUMNS = ("exec_id", "grant_kb", "elapsed_us")


def _to_counters(executions: DataFrame) -> DataFrame:
    return executions.select(
        *STATEMENT_KEY,
        *(counter.of_row() for counter in _COUNTERS),
        *(col(name).alias(f"last_{name}") for name in _LAST_VALUE_COLUMNS),
    )


def _merge_counters(counters: DataFrame) -> DataFrame:
    last_value_columns = [f"last_{name}" for name in _LAST_VALUE_COLUMNS]
    latest = latest_struct(["last_seen"], last_value_columns).alias("last")
    return (
        counters.groupBy(*STATEMENT_KEY)
        .agg(*(counter.combined() for counter in _COUNTERS), latest)
        .selectExpr("* except (last)", *(f"last.{name}" for name in last_value_columns))
    )


def stream_execution_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Incrementally update per-statement counters in `live_execution_stats`.

    The `last_*` columns come from the latest execution by start time, not by arrival order.
    """
    run = StreamRun(spark, "live_execution_stats", data_dir, out_dir, **options)
    exec_log = run.read("exec_log").select(
        *STATEMENT_KEY, *_LAST_VALUE_COLUMNS, "ts", "logical_reads"
    )
    schema = _to_counters(exec_log).schema
    table = run.upsert_table(
        "live_execution_stats", schema, STATEMENT_KEY, by="sql_handle"
    )

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.accumulate(_to_counters(batch_df), _merge_counters, load_id)

    run.process_once_each(exec_log, "exec_id", upsert_batch)
    return table.read().drop("last_exec_id")


def _count_by_sliding_window(executions: DataFrame) -> DataFrame:
    """Aggregate into 15-minute buckets and emit each for the four one-hour windows containing it."""
    bucket_counts = executions.groupBy(
        window("ts", "15 minutes").start.alias("quarter")
    ).agg(
        count("*").alias("runs"),
        count("shortfall_kb").alias("spills"),
        sum_or_zero("shortfall_kb").alias("shortfall_kb"),
        count_if("oversized").alias("oversized"),
    )
    sliding_window = window("quarter", "1 hour", "15 minutes")
    return bucket_counts.select(
        sliding_window.start.alias("window_start"), *bucket_counts.columns[1:]
    )


def _sum_window_counts(hours: DataFrame) -> DataFrame:
    measure_columns = hours.drop("window_start").columns
    return hours.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in measure_columns)
    )


def stream_hourly_spills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Count spills and oversized grants in `live_hourly_spills` (one-hour window, 15-minute slide)."""
    run = StreamRun(spark, "live_hourly_spills", data_dir, out_dir, **options)
    exec_log = run.read("exec_log").select(
        "exec_id",
        "ts",
        memory_shortfall().alias("shortfall_kb"),
        is_oversized().alias("oversized"),
    )
    table = run.upsert_table(
        "live_hourly_spills",
        _count_by_sliding_window(exec_log).schema,
        ["window_start"],
    )

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.accumulate(
            _count_by_sliding_window(batch_df), _sum_window_counts, load_id
        )

    run.process_once_each(exec_log, "exec_id", upsert_batch)
    return table.read()
