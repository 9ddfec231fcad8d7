"""Measure how quickly each statement's memory grant converges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from tillwatch.operators.ranges import RANGE_COLUMN, RangeBounds, running_frame
from tillwatch.plans.memory.sizing import is_spilling
from tillwatch.sources.executions import RUN_ORDER, STATEMENT_KEY
from tillwatch.sources.inputs import read_table


def grant_convergence(
    spark: SparkSession, data_dir: str, level: int = 150
) -> DataFrame:
    """Count the executions each statement took to reach its final grant at a compatibility level.

    `settled_run` is the position of the last execution that changed the grant, or 1 if none did.
    Spills are counted separately before that execution and from it onward. Executions are
    aggregated within each range first, then across ranges.
    """
    log = read_table(spark, data_dir, "exec_log").withColumn("spilled", is_spilling())
    log = log.filter((col("compat_level") == level) & col("grant_kb").isNotNull())
    ranges = RangeBounds.sample(log, RUN_ORDER, STATEMENT_KEY)
    segments = ranges.assign_dropping_copies(log).selectExpr(
        "*",
        "1L as runs",
        "grant_kb as first_grant_kb",
        "grant_kb as final_grant_kb",
        "0L as change_count",
        "1L as settled_run",
        "0L as spills_before",
        "if(spilled, 1L, 0L) as spills",
    )
    per_range = _merge_segment_stats(
        segments, [*STATEMENT_KEY, RANGE_COLUMN], ranges.within
    )
    return _merge_segment_stats(per_range, STATEMENT_KEY, ranges.across).selectExpr(
        "* except (spills)", "spills - spills_before as spills_after"
    )


def _merge_segment_stats(
    segments: DataFrame, keys: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Merge the statistics of consecutive execution history segments into one row per key."""
    with_offsets = segments.withColumns(
        {
            "stepped": col("first_grant_kb") != lag("final_grant_kb").over(window),
            "runs_ahead": F.sum("runs").over(running_frame(window)) - col("runs"),
            "spills_ahead": F.sum("spills").over(running_frame(window)) - col("spills"),
        }
    )
    has_changed = "stepped or change_count > 0"
    agg_exprs = (
        "sum(runs) as runs",
        "min_by(first_grant_kb, runs_ahead) as first_grant_kb",
        "max_by(final_grant_kb, runs_ahead) as final_grant_kb",
        "sum(change_count) + count_if(stepped) as change_count",
        f"max(if({has_changed}, runs_ahead + settled_run, 1)) as settled_run",
        f"max(if({has_changed}, spills_ahead + spills_before, 0)) as spills_before",
        "sum(spills) as spills",
    )
    return with_offsets.groupBy(*keys).agg(*map(expr, agg_exprs))
