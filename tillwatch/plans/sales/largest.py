"""Top-N sales by total. Ties are broken by ascending `sale_id`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.money import sum_amounts
from tillwatch.operators.top import prefilter_top_n, get_top_n, get_top_n_per_group
from tillwatch.sources.inputs import read_table


def _order_by_total_desc() -> list[Column]:
    return [col("total").desc_nulls_last(), col("sale_id")]


def largest_sales(sales: DataFrame, count: int) -> DataFrame:
    """Return the top `count` sales sorted by descending total, with row numbers in `place`."""
    return get_top_n(
        prefilter_top_n(sales, "total", "sale_id", count), count, _order_by_total_desc()
    )


def top_sales(spark: SparkSession, data_dir: str, count: int = 10_000) -> DataFrame:
    """Return the top `count` sales in the ledger, sorted by descending total."""
    return largest_sales(read_table(spark, data_dir, "sale_ledger"), count)


def top_sales_per_day(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` sales per day, along with that day's overall sales total."""
    sales = read_table(spark, data_dir, "sale_ledger").drop("freight")
    sales = sales.filter("sale_date is not null and total is not null")
    day_totals = sales.groupBy("sale_date").agg(sum_amounts("total").alias("day_total"))
    daily_top_sales = get_top_n_per_group(
        sales, ["sale_date"], count, _order_by_total_desc()
    )
    return daily_top_sales.join(day_totals, "sale_date").select(
        "sale_date", "place", "sale_id", "total", "day_total"
    )
