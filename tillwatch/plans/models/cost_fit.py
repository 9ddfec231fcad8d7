"""Regression model of elapsed execution time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.numbers import log_size
from tillwatch.operators.regression import fit_least_squares
from tillwatch.plans.memory.sizing import memory_shortfall
from tillwatch.sources.executions import executions
from tillwatch.sources.inputs import read_table


def elapsed_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress elapsed time on CPU time, reads and memory shortfall for each compatibility level.

    All four are transformed with ln(1 + value). Estimates are null if there is no unique solution.
    """
    log = (
        read_table(spark, data_dir, "exec_log")
        .filter(
            "compat_level is not null and ideal_kb is not null and grant_kb is not null"
        )
        .filter("elapsed_us >= 0 and cpu_us >= 0 and logical_reads >= 0")
        .withColumn("shortfall_kb", memory_shortfall())
    )
    runs = executions(
        log, "compat_level", "elapsed_us", "cpu_us", "logical_reads", "shortfall_kb"
    )
    features = {
        "cpu_coef": log_size("cpu_us"),
        "reads_coef": log_size("logical_reads"),
        "shortfall_coef": log_size("shortfall_kb"),
    }
    fits = fit_least_squares(runs, ["compat_level"], log_size("elapsed_us"), features)
    return fits.withColumnRenamed("row_count", "runs")
