"""Skew-tolerant window operations: running sums, row numbers, ranks and lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    rank,
    struct,
)

from tillwatch.operators.ranges import (
    RANGE_COLUMN,
    RangeBounds,
    preceding_frame,
    running_frame,
    unbounded_frame,
)
from tillwatch.session import get_parallelism


def with_running_sum(
    df: DataFrame,
    ranges: RangeBounds,
    amount: Column,
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add the running sum of a non-null `amount`, and the group total if `total_col` is set."""
    ranged = ranges.assign(df)
    range_sum = F.sum("_sum")
    summaries = (
        ranged.filter(ranges.is_cut)
        .groupBy(*ranges.keys, RANGE_COLUMN)
        .agg(F.sum(amount).alias("_sum"))
        .select(
            *ranges.keys,
            RANGE_COLUMN,
            range_sum.over(preceding_frame(ranges.across)).alias("_earlier"),
            range_sum.over(unbounded_frame(ranges.across)).alias("_total"),
        )
    )
    local_sums = {output_col: F.sum(amount).over(running_frame(ranges.within))}
    global_sums = {output_col: col(output_col) + coalesce("_earlier", lit(0))}
    if total_col is not None:
        local_sums[total_col] = F.sum(amount).over(unbounded_frame(ranges.within))
        global_sums[total_col] = coalesce("_total", total_col)
    joined = _join_summaries(ranged.withColumns(local_sums), summaries, ranges)
    return joined.withColumns(global_sums).select(*df.columns, *global_sums)


def with_row_number(
    df: DataFrame, ranges: RangeBounds, output_col: str, size_col: str | None = None
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, and the group size if `size_col` is set."""
    return with_running_sum(df, ranges, lit(1), output_col, size_col)


def with_previous(
    df: DataFrame, ranges: RangeBounds, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add the previous row's `columns` as a struct, which is null for a group's first row."""
    ranged = ranges.assign(df)
    values = struct(*columns)
    summaries = (
        ranged.filter(ranges.is_cut)
        .groupBy(*ranges.keys, RANGE_COLUMN)
        .agg(max_by(values, struct(*ranges.order)).alias("_last"))
        .select(
            *ranges.keys,
            RANGE_COLUMN,
            lag("_last").over(ranges.across).alias("_carried"),
        )
    )
    lagged = ranged.withColumn(output_col, lag(values).over(ranges.within))
    joined = _join_summaries(lagged, summaries, ranges)
    return joined.select(
        *df.columns, coalesce(output_col, "_carried").alias(output_col)
    )


def sort_with_rank(
    df: DataFrame, sort_key: Column, tie_breaker: str, output_col: str
) -> DataFrame:
    """Sort by ascending `sort_key`, nulls first, and add a rank. Equal values get the same rank.

    The input is scanned three times (to sample, to count each range, and in full) and shuffled
    once: consecutive ranges go to consecutive partitions, which are sorted and ranked locally.
    `tie_breaker` orders equal values and lets a very common value span several partitions.
    """
    keyed = df.withColumn("_value", sort_key)
    ranges = RangeBounds.sample(keyed, ["_value", tie_breaker])
    ranged = ranges.assign_parting_ties(keyed)
    offsets = (
        ranged.filter(ranges.is_cut)
        .groupBy(RANGE_COLUMN)
        .agg(count("*").alias("_size"), F.min("_value").alias("_lowest"))
        .withColumn(
            "_before", F.sum("_size").over(running_frame(ranges.across)) - col("_size")
        )
        .select(
            RANGE_COLUMN,
            F.min("_before").over(Window.partitionBy("_lowest")).alias("_earlier"),
        )
    )
    range_count = len(ranges.cuts) + 1
    num_tasks = min(get_parallelism(df.sparkSession), range_count)
    partition_id = expr(
        f"int(bigint({RANGE_COLUMN} div 3) * {num_tasks} div {range_count})"
    )
    partitioned = ranged.withColumn("_task", partition_id).repartitionById(
        num_tasks, "_task"
    )
    local_rank = rank().over(
        Window.partitionBy("_task", RANGE_COLUMN).orderBy("_value")
    )
    sorted_df = partitioned.sortWithinPartitions(
        "_task", RANGE_COLUMN, "_value", tie_breaker
    )
    return _join_summaries(
        sorted_df.withColumn(output_col, local_rank), offsets, ranges
    ).select(
        *df.columns, (col(output_col) + coalesce("_earlier", lit(0))).alias(output_col)
    )


def _join_summaries(
    df: DataFrame, summaries: DataFrame, ranges: RangeBounds
) -> DataFrame:
    """Join rows to their range summaries, which are safe to broadcast: at most two per boundary."""
    join_key = struct(*ranges.keys, RANGE_COLUMN)
    summaries = summaries.withColumn("_summary_of", join_key).drop(
        *ranges.keys, RANGE_COLUMN
    )
    return df.join(broadcast(summaries), join_key == col("_summary_of"), "left")
