"""Compute the peak memory granted to concurrent executions with a sweep-line algorithm.

Each execution emits a positive delta at its start and a negative delta at its end. Time is measured
in half-microsecond ticks. Negative deltas are shifted one tick earlier, so they sort before
positive deltas with the same timestamp, and one on an hour boundary belongs to the previous hour.
A peak always occurs at a positive delta or at the start of an hour.

A time span is summarized by its net change (`kb`, `running`) and its `peak` relative to its
starting level. Deltas are merged into ranges and ranges into hours, which spreads a busy hour over
many tasks. Only the hourly rows, whose count is bounded by the date range, are sorted globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lead, when

from tillwatch.functions.dates import HOUR_US, epoch_micros, from_epoch_micros
from tillwatch.operators.ranges import RANGE_COLUMN, RangeBounds, running_frame
from tillwatch.sources.inputs import read_table

_TICKS_PER_HOUR = 2 * HOUR_US


def concurrent_grant_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's peak granted memory, when it was first reached, and the concurrency then.

    An execution holds its grant over the half-open interval [start, end). Hours with no active
    grants are omitted.
    """
    log = read_table(spark, data_dir, "exec_log").filter(
        "grant_kb > 0 and elapsed_us > 0"
    )
    deltas = _build_grant_deltas(log)
    ranges = RangeBounds.sample(deltas, ["tick", "exec_id"], ["hour"])
    spans = (
        ranges.assign_dropping_copies(deltas)
        .selectExpr("*", "if(kb > 0, 1, -1) as running")
        .withColumn("peak", _memory_level("if(kb > 0, kb, null)", "tick", "running"))
    )
    per_range = _merge_spans(spans, ["hour", RANGE_COLUMN], ranges.within)
    return (
        _hourly_peaks(_merge_spans(per_range, ["hour"], ranges.across))
        .filter("peak.kb > 0")
        .select(
            from_epoch_micros(expr("hour div 2")).alias("hour_start"),
            col("peak.kb").alias("peak_kb"),
            from_epoch_micros(expr("-peak.earliness div 2")).alias("peak_at"),
            "peak.running",
        )
    )


def _memory_level(kb: str, tick: str, running: str) -> Column:
    """Build a memory level struct ordered by `kb`; on ties, the earlier tick compares greater."""
    return expr(f"struct({kb} as kb, -({tick}) as earliness, {running} as running)")


def _build_grant_deltas(log: DataFrame) -> DataFrame:
    stack_expr = "stack(2, 2 * began, grant_kb, 2 * (began + elapsed_us) - 1, -grant_kb) as (tick, kb)"
    deltas = log.withColumn("began", epoch_micros("ts")).selectExpr(
        "exec_id", stack_expr
    )
    return deltas.selectExpr("*", f"tick - pmod(tick, {_TICKS_PER_HOUR}) as hour")


def _accumulate_spans(spans: DataFrame, window: WindowSpec) -> DataFrame:
    """Add each span's opening level (the sum of preceding spans) and offset its peak by it."""
    opening_columns = {
        f"opening_{name}": F.sum(name).over(running_frame(window)) - col(name)
        for name in ("kb", "running")
    }
    adjusted_peak = _memory_level(
        "opening_kb + peak.kb", "-peak.earliness", "opening_running + peak.running"
    )
    return spans.withColumns(opening_columns).withColumn("peak", adjusted_peak)


def _merge_spans(
    spans: DataFrame, keys: Sequence[str], window: WindowSpec
) -> DataFrame:
    agg_exprs = ("sum(kb) as kb", "sum(running) as running", "max(peak) as peak")
    return _accumulate_spans(spans, window).groupBy(*keys).agg(*map(expr, agg_exprs))


def _hourly_peaks(hourly_spans: DataFrame) -> DataFrame:
    """Return the peak per hour, forward-filling hours that have active grants but no deltas."""
    hour_window = Window.orderBy("hour")
    last_gap_hour = f"if(opening_kb + kb > 0, next_hour - {_TICKS_PER_HOUR}, hour)"
    hour_peak = greatest("peak", _memory_level("opening_kb", "hour", "opening_running"))
    gap_peak = _memory_level("opening_kb + kb", "covered", "opening_running + running")
    peak = when(col("covered") == col("hour"), hour_peak).otherwise(gap_peak)
    return (
        _accumulate_spans(hourly_spans, hour_window)
        .withColumn("next_hour", lead("hour").over(hour_window))
        .withColumn(
            "covered",
            expr(f"explode(sequence(hour, {last_gap_hour}, {_TICKS_PER_HOUR}))"),
        )
        .select(col("covered").alias("hour"), peak.alias("peak"))
    )
