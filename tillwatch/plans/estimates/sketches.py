"""Estimates from mergeable sketches. Each job scans its input once and shuffles only sketches.

Sketches are merged in two stages, so no single task has to merge them all, however many scan tasks
there are. The log is read as delivered, without deduplication.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from tillwatch.operators.ranges import running_frame, unbounded_frame
from tillwatch.sources.executions import STATEMENT_KEY
from tillwatch.sources.inputs import read_table

# A frequent-items sketch's count error is at most this factor * total rows / tracked items.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    """Return the first-stage merge bucket for the current partition's sketch."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("merger")


def approx_elapsed_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate median and tail latency per day and optimizer level (rank error 1/`accuracy`)."""
    quantiles = percentile_approx("elapsed_us", [0.5, 0.95, 0.99], accuracy)
    return (
        read_table(spark, data_dir, "exec_log")
        .groupBy(col("ts").cast("date").alias("run_date"), "compat_level")
        .agg(count("*").alias("row_count"), quantiles.alias("q"))
        .selectExpr(
            "* except (q)", "q[0] as p50_us", "q[1] as p95_us", "q[2] as p99_us"
        )
    )


def approx_distinct_statements(
    spark: SparkSession, data_dir: str, precision_bits: int = 15
) -> DataFrame:
    """Estimate the number of distinct statements run per day and over a trailing 7-day window.

    Weekly counts come from the union of daily HyperLogLog sketches, so the log is read once. The
    default precision has a standard error of about 0.6%.
    """
    sketch = hll_sketch_agg(xxhash64(*STATEMENT_KEY), precision_bits)
    week_window = Window.orderBy(unix_date("run_date")).rangeBetween(-6, 0)
    return (
        read_table(spark, data_dir, "exec_log")
        .select(
            *STATEMENT_KEY, col("ts").cast("date").alias("run_date"), _merge_bucket()
        )
        .groupBy("run_date", "merger")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
        .groupBy("run_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "run_date",
            "row_count",
            hll_sketch_estimate("sketch").alias("day_statements"),
            hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
                "week_statements"
            ),
        )
    )


def approx_heavy_statements(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find statements that make up at least `min_share` of the log, with approximate counts.

    Returns every such heavy hitter and no statement below half of `min_share`: the sketch is sized
    for an error under a quarter of `min_share`, and the threshold is three quarters of it.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    return (
        read_table(spark, data_dir, "exec_log")
        .select(concat_ws(" ", *STATEMENT_KEY).alias("statement"), _merge_bucket())
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(statement, {max_items_tracked}) as sketch"),
            count("*").alias("log_rows"),
        )
        .groupBy(lit(0).alias("whole_log"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) as sketch"),
            F.sum("log_rows").alias("log_rows"),
        )
        .withColumn("frequent", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(inline("frequent"), "log_rows")
        .filter(col("count") >= col("log_rows") * (0.75 * min_share))
        .selectExpr(
            "bigint(split_part(item, ' ', 1)) as sql_handle",
            "int(split_part(item, ' ', 2)) as start_offset",
            "int(split_part(item, ' ', 3)) as end_offset",
            "count as est_count",
            "log_rows",
        )
    )


def approx_price_bands(
    spark: SparkSession, data_dir: str, num_bands: int = 20, accuracy: int = 4000
) -> DataFrame:
    """Estimate the unit price boundaries that split priced order lines into equal-frequency bands.

    Each merge bucket is summarized by `accuracy` evenly spaced quantiles, which are then combined,
    weighted by row count. A boundary's relative rank error is at most 1.5 / `accuracy`.
    """
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / accuracy}D' for i in range(accuracy))})"
    )
    price_window = Window.orderBy("price")
    last_boundary_sql = (
        f"least(int(through * {num_bands} div all_weight), {num_bands - 1})"
    )
    return (
        read_table(spark, data_dir, "order_detail")
        .filter("unit_price is not null")
        .select("unit_price", _merge_bucket())
        .groupBy("merger")
        .agg(
            percentile_approx("unit_price", probabilities, accuracy).alias("prices"),
            count("*").alias("weight"),
        )
        .select(explode("prices").alias("price"), "weight")
        .select(
            "price",
            F.sum("weight").over(running_frame(price_window)).alias("through"),
            F.sum("weight").over(unbounded_frame(price_window)).alias("all_weight"),
        )
        .filter(f"{last_boundary_sql} > 0")
        .withColumn("cut_no", explode(expr(f"sequence(1, {last_boundary_sql})")))
        .groupBy("cut_no")
        .agg(
            F.min("price").alias("cut_price"),
            expr(f"max(all_weight) div {accuracy} as priced_lines"),
        )
    )
