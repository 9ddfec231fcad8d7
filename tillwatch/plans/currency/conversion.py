"""Conversion of order subtotals to the base currency.

Two rules are in use. The function rule leaves an amount unchanged whenever the rate is null. The
inline rule does so only when the rate id is null, so it yields null for orders whose id resolves to
no rate. Both truncate each quotient to four decimal places and fail on a zero rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    month,
    when,
    year,
)

from tillwatch.functions.dates import months
from tillwatch.functions.money import CONVERT_CURRENCY, money_divide, to_base_currency
from tillwatch.functions.numbers import sum_or_zero
from tillwatch.operators.ranges import running_frame
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import MONEY_SUM


def with_rates(orders_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add `average_rate` and `currency_code` ('BASE' if no rate id, 'UNKNOWN' if unmatched)."""
    currency_code_sql = (
        "if(currency_rate_id is null, 'BASE', ifnull(currency_code, 'UNKNOWN'))"
    )
    return orders_df.join(rates_df, "currency_rate_id", "left").select(
        *orders_df.columns,
        "average_rate",
        expr(currency_code_sql).alias("currency_code"),
    )


def rated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its exchange rate and currency, including orders with no rate."""
    rates_df = read_table(spark, data_dir, "currency_rate")
    return with_rates(read_table(spark, data_dir, "order_header"), rates_df)


def base_amount() -> Column:
    """Convert a rated order's subtotal using the function rule."""
    return to_base_currency("sub_total", "average_rate")


def inline_base_amount() -> Column:
    """Convert a rated order's subtotal using the inline rule."""
    return when(col("currency_rate_id").isNull(), col("sub_total")).otherwise(
        money_divide("sub_total", "average_rate")
    )


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every order's subtotal using the SQL function `convert_currency`."""
    CONVERT_CURRENCY.define(spark)
    return rated_orders(spark, data_dir).select(
        "sales_order_id",
        "currency_rate_id",
        "average_rate",
        "sub_total",
        CONVERT_CURRENCY("sub_total", "average_rate").alias("base_amount"),
    )


def order_rate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order's exchange rate status as 'base', 'rated', 'blank' or 'unknown'."""
    rates_df = read_table(spark, data_dir, "currency_rate")
    status = (
        when(col("currency_rate_id").isNull(), "base")
        .when(col("currency_code").isNull(), "unknown")
        .when(col("average_rate").isNull(), "blank")
        .otherwise("rated")
    )
    orders_df = read_table(spark, data_dir, "order_header").join(
        rates_df, "currency_rate_id", "left"
    )
    return orders_df.select(
        "sales_order_id", "currency_rate_id", status.alias("rate_status")
    )


def inline_base_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all orders in the base currency using the inline rule."""
    return rated_orders(spark, data_dir).agg(
        F.sum(inline_base_amount()).alias("base_total")
    )


def function_base_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all orders in the base currency using the SQL function."""
    return convert_currency(spark, data_dir).agg(
        F.sum("base_amount").alias("base_total")
    )


def currency_total_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both rules' totals per currency, with the unrated orders that explain the gap."""
    is_unrated = expr("currency_rate_id is not null and average_rate is null")
    return (
        rated_orders(spark, data_dir)
        .groupBy("currency_code")
        .agg(
            count("*").alias("order_count"),
            F.sum(inline_base_amount()).alias("inline_total"),
            F.sum(base_amount()).alias("function_total"),
            count_if(is_unrated).alias("unrated_orders"),
            F.sum(when(is_unrated, col("sub_total"))).alias("unrated_amount"),
        )
    )


def monthly_currency_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report base-currency revenue by month and order currency, with year-to-date totals."""
    monthly_df = (
        rated_orders(spark, data_dir)
        .groupBy(
            year("order_date").alias("order_year"),
            month("order_date").alias("month_id"),
            "currency_code",
        )
        .agg(
            count("*").alias("order_count"),
            sum_or_zero(base_amount()).alias("base_total"),
        )
    )
    year_window = Window.partitionBy("order_year", "currency_code").orderBy("month_id")
    return monthly_df.join(broadcast(months(spark)), "month_id").select(
        "order_year",
        "month_id",
        "month_name",
        "currency_code",
        "order_count",
        "base_total",
        F.sum("base_total")
        .over(running_frame(year_window))
        .cast(MONEY_SUM)
        .alias("year_to_date"),
    )
