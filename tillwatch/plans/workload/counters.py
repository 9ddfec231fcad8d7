"""Jobs over the polled counters, which are cumulative and reset whenever a statement is recached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    try_divide,
)

from tillwatch.functions.numbers import integer_divide, wide_sum
from tillwatch.operators.ordered import with_previous
from tillwatch.operators.ranges import RangeBounds
from tillwatch.operators.top import get_latest_per_key
from tillwatch.plans.workload.reports import AD_HOC
from tillwatch.sources.executions import STATEMENT_KEY
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage

CACHE_ENTRY_KEY = (*STATEMENT_KEY, "creation_time")
POLL_ORDER = ("polled_at", "counter_id")

# Maps each delta column to its cumulative source counter.
_DELTA_COLUMNS = {
    "executions": "execution_count",
    "grant_kb": "total_grant_kb",
    "elapsed_us": "total_elapsed_us",
    "logical_reads": "total_reads",
}


def poll_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's average and range of elapsed time, and the percent of its grant used."""
    return read_table(spark, data_dir, "statement_counters").select(
        "counter_id",
        integer_divide(
            integer_divide("total_elapsed_us", "execution_count"), 1000
        ).alias("avg_elapsed_ms"),
        integer_divide(col("max_elapsed_us") - col("min_elapsed_us"), 1000).alias(
            "spread_ms"
        ),
        integer_divide(col("total_used_kb") * 100, "total_grant_kb").alias(
            "used_percent"
        ),
    )


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the cumulative counters to deltas between consecutive polls of each cache entry.

    The first interval starts at the entry's creation time. Duplicate polls are resolved by keeping
    the highest `counter_id`. A delta is null if either value is null. Negative deltas are kept.
    """
    counters = read_table(spark, data_dir, "statement_counters")
    counter_columns = list(_DELTA_COLUMNS.values())
    polls = counters.groupBy(*CACHE_ENTRY_KEY, "polled_at").agg(
        F.max("counter_id").alias("counter_id"),
        *(max_by(column, "counter_id").alias(column) for column in counter_columns),
    )
    ranges = RangeBounds.sample(counters, ["polled_at"], CACHE_ENTRY_KEY)
    return with_previous(
        polls, ranges, ["polled_at", *counter_columns], "previous"
    ).selectExpr(
        "counter_id",
        *STATEMENT_KEY,
        "ifnull(previous.polled_at, creation_time) as interval_start",
        "polled_at",
        *(
            f"{column} - if(previous is null, 0, previous.{column}) as {name}"
            for name, column in _DELTA_COLUMNS.items()
        ),
    )


def cache_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, recached and single-use cache entries per day.

    Every entry after a statement's first is `recached`. Recaching discards memory grant feedback,
    and a high daily count suggests a flushed or undersized cache. `single_use` and
    `execution_count` are based on each entry's latest poll.
    """
    polls = read_table(spark, data_dir, "statement_counters").select(
        *CACHE_ENTRY_KEY, *POLL_ORDER, "execution_count"
    )
    first_day = F.min("cached_on").over(Window.partitionBy(*STATEMENT_KEY))
    return (
        get_latest_per_key(polls, CACHE_ENTRY_KEY, POLL_ORDER)
        .groupBy(*STATEMENT_KEY, col("creation_time").cast("date").alias("cached_on"))
        .agg(
            count("*").alias("entry_count"),
            count_if(col("execution_count") == 1).alias("single_use"),
            F.sum("execution_count").alias("execution_count"),
        )
        .withColumn("first_entries", (col("cached_on") == first_day).cast("int"))
        .groupBy("cached_on")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            F.sum(col("entry_count") - col("first_entries")).alias("recached"),
            F.sum("single_use").alias("single_use"),
            F.sum("execution_count").alias("execution_count"),
        )
    )


def object_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cache entry's latest poll by object, with the object's share of elapsed time.

    Entries with no matching catalog object are grouped into a single 'Ad-Hoc' row. Costs are
    pre-aggregated before each join, so the join key is unique on that side.
    """
    sum_columns = ("execution_count", "total_elapsed_us", "total_reads")

    def aggregate_costs(costs: DataFrame, *keys: Column | str) -> DataFrame:
        return costs.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("entry_count", *sum_columns)),
            F.max("max_grant_kb").alias("max_grant_kb"),
        )

    polls = read_table(spark, data_dir, "statement_counters").select(
        *CACHE_ENTRY_KEY, *POLL_ORDER, *sum_columns, "max_grant_kb"
    )
    entries = get_latest_per_key(polls, CACHE_ENTRY_KEY, POLL_ORDER).withColumn(
        "entry_count", lit(1)
    )
    texts = read_table(spark, data_dir, "statement_text")
    costs_by_id = aggregate_costs(
        aggregate_costs(entries, "sql_handle").join(texts, "sql_handle", "left"),
        "object_id",
    )
    object_costs = aggregate_costs(
        costs_by_id.join(
            read_table(spark, data_dir, "catalog_objects"), "object_id", "left"
        ),
        expr("if(object_name is null, null, object_id) as object_id"),
        "schema_name",
        coalesce("object_name", lit(AD_HOC)).alias("object_name"),
    )
    object_costs = stage(object_costs, "object-costs")
    overall_elapsed_us = object_costs.agg(
        wide_sum("total_elapsed_us").cast("double")
    ).scalar()
    return object_costs.withColumn(
        "elapsed_share", try_divide("total_elapsed_us", overall_elapsed_us)
    )
