"""Compare statements across compatibility levels and against row estimates and historical baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    unix_date,
    when,
)

from tillwatch.functions.numbers import integer_divide, whole_mean, wide_sum
from tillwatch.sources.executions import STATEMENT_KEY, executions_by
from tillwatch.sources.inputs import read_table

# For each compared cost: (log column, prefix of the average columns, gain column).
_COSTS = (
    ("elapsed_us", "elapsed_us", "elapsed_gain"),
    ("cpu_us", "cpu_us", "cpu_gain"),
    ("logical_reads", "reads", "reads_gain"),
)


def level_comparison(
    spark: SparkSession, data_dir: str, old_level: int = 140, new_level: int = 150
) -> DataFrame:
    """Compare the average costs of the statements that ran at both compatibility levels.

    Gain is the old average divided by the new one, so a value above 1 means the new level is cheaper.
    """
    levels = (old_level, new_level)
    at_level = {level: col("compat_level") == level for level in levels}
    exec_log = read_table(spark, data_dir, "exec_log").filter(
        col("compat_level").isin(*levels)
    )
    averages = [
        whole_mean(when(at_level[level], col(source_col))).alias(
            f"{avg_prefix}_{level}"
        )
        for source_col, avg_prefix, _ in _COSTS
        for level in levels
    ]
    gains = {
        gain_col: try_divide(f"{avg_prefix}_{old_level}", f"{avg_prefix}_{new_level}")
        for _, avg_prefix, gain_col in _COSTS
    }
    return (
        executions_by(
            exec_log,
            STATEMENT_KEY,
            "compat_level",
            "elapsed_us",
            "cpu_us",
            "logical_reads",
        )
        .groupBy(*STATEMENT_KEY)
        .agg(
            *(count_if(at_level[level]).alias(f"runs_{level}") for level in levels),
            *averages,
        )
        .filter(f"runs_{old_level} > 0 and runs_{new_level} > 0")
        .withColumns(gains)
    )


def is_one_row_underestimate() -> Column:
    """Check whether at most one row was estimated but more were returned; null if unknown."""
    return (col("est_rows") <= 1) & (col("actual_rows") > 1)


def row_estimate_errors(
    spark: SparkSession, data_dir: str, error_factor: int = 10
) -> DataFrame:
    """Compare estimated and actual row counts per statement and compatibility level.

    Both counts are clamped to a minimum of 1, and the error is the larger divided by the smaller
    (the q-error). `typical_error` is its geometric mean. `one_row_guesses` counts executions
    estimated at one row or fewer that returned more, a symptom of a table variable without
    statistics.
    """
    exec_log = read_table(spark, data_dir, "exec_log").filter(
        "compat_level is not null and est_rows is not null and actual_rows is not null"
    )
    estimated = greatest("est_rows", lit(1))
    actual = greatest("actual_rows", lit(1))
    q_error = greatest(estimated, actual) / least(estimated, actual)
    return (
        executions_by(
            exec_log, STATEMENT_KEY, "compat_level", "est_rows", "actual_rows"
        )
        .groupBy(*STATEMENT_KEY, "compat_level")
        .agg(
            count("*").alias("runs"),
            count_if(is_one_row_underestimate()).alias("one_row_guesses"),
            count_if(integer_divide(actual, error_factor) >= estimated).alias(
                "far_under"
            ),
            count_if(integer_divide(estimated, error_factor) >= actual).alias(
                "far_over"
            ),
            F.max(q_error).alias("max_error"),
            exp(avg(log(q_error))).alias("typical_error"),
        )
    )


def statement_regressions(
    spark: SparkSession,
    data_dir: str,
    min_runs: int = 3,
    min_baseline_runs: int = 10,
    slowdown: float = 2,
) -> DataFrame:
    """Flag days when a statement's mean elapsed time exceeds `slowdown` times its prior 7-day mean."""
    exec_log = read_table(spark, data_dir, "exec_log").withColumn(
        "run_date", col("ts").cast("date")
    )
    daily = (
        executions_by(exec_log, STATEMENT_KEY, "run_date", "elapsed_us")
        .groupBy(*STATEMENT_KEY, "run_date")
        .agg(count("*").alias("runs"), wide_sum("elapsed_us").alias("total_us"))
    )
    prior_week = (
        Window.partitionBy(*STATEMENT_KEY)
        .orderBy(unix_date("run_date"))
        .rangeBetween(-7, -1)
    )
    return (
        daily.withColumns(
            {
                "baseline_runs": F.sum("runs").over(prior_week),
                "baseline_us": F.sum("total_us").over(prior_week),
            }
        )
        .filter((col("runs") >= min_runs) & (col("baseline_runs") >= min_baseline_runs))
        .select(
            *STATEMENT_KEY,
            "run_date",
            "runs",
            integer_divide("total_us", "runs").alias("avg_us"),
            "baseline_runs",
            integer_divide("baseline_us", "baseline_runs").alias("baseline_avg_us"),
        )
        .filter(col("avg_us") > col("baseline_avg_us").cast("decimal(19,0)") * slowdown)
    )
