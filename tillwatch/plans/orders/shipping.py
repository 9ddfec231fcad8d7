"""Shipping lead times and order backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit

from tillwatch.functions.dates import (
    INCLUSIVE_DAYS,
    TimestampLike,
    timestamp_literal,
    now,
    subtract_days,
)
from tillwatch.sources.inputs import read_table


def inclusive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calendar days from order date to ship date, inclusive.

    Registers the SQL function `inclusive_days`. A ship date before the order date yields 0 or less.
    """
    INCLUSIVE_DAYS.define(spark)
    day_count = INCLUSIVE_DAYS("order_date", "ship_date")
    return read_table(spark, data_dir, "order_header").select(
        "sales_order_id", "order_date", "ship_date", day_count.alias("day_count")
    )


def orders_by_days_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by inclusive days open. Unshipped orders have a null `day_count`."""
    orders = inclusive_days(spark, data_dir)
    return orders.groupBy("day_count").agg(count("*").alias("order_count"))


def account_shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's minimum, mean and maximum shipping delay in calendar days."""
    delay_days = datediff("ship_date", "order_date")
    return (
        read_table(spark, data_dir, "order_header")
        .groupBy("account_number")
        .agg(
            count(delay_days).alias("shipped_orders"),
            F.min(delay_days).alias("min_days"),
            avg(delay_days).alias("avg_days"),
            F.max(delay_days).alias("max_days"),
        )
    )


def unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that have not been shipped."""
    return (
        read_table(spark, data_dir, "order_header")
        .filter("ship_date is null")
        .drop("ship_date")
    )


def order_backlog(
    spark: SparkSession, data_dir: str, as_of: TimestampLike | None = None
) -> DataFrame:
    """Return the orders that were open at `as_of` (default: now), with their age in days."""
    as_of_ts = timestamp_literal(as_of or now(spark))
    ship_date = col("ship_date")
    return (
        read_table(spark, data_dir, "order_header")
        .filter(
            (col("order_date") <= as_of_ts)
            & (ship_date.isNull() | (ship_date > as_of_ts))
        )
        .select(
            "sales_order_id",
            "order_date",
            as_of_ts.alias("as_of"),
            datediff(as_of_ts, "order_date").alias("age_days"),
        )
    )


def rushed_orders(
    spark: SparkSession, data_dir: str, lead_days: float = 1.5
) -> DataFrame:
    """Return the orders with a lead time shorter than `lead_days`, which may be fractional."""
    return (
        read_table(spark, data_dir, "order_header")
        .select("sales_order_id", "order_date", "ship_date")
        .withColumn("due_by", subtract_days("ship_date", lit(lead_days)))
        .filter("order_date > due_by")
    )
