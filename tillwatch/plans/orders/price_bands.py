"""Order lines filtered by unit price band. Bounds are inclusive and null prices are excluded."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from tillwatch.functions.named import SqlFunction
from tillwatch.operators.layout import cluster_by
from tillwatch.operators.ordered import sort_with_rank
from tillwatch.session import session_settings
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import MONEY, MONEY_SUM, SCHEMAS
from tillwatch.sources.stored import Table, Warehouse

Price = int | float | Decimal

PRICE_BAND = SqlFunction(
    name="price_band",
    parameters=f"low {MONEY}, high {MONEY}",
    returns=f"table({SCHEMAS['order_detail']})",
    body="select * from {lines} where unit_price between low and high",
)


def _to_decimal(price: Price) -> Decimal:
    """Convert to Decimal, as a float bound forces a cast to double that blocks filter pushdown."""
    return Decimal(str(price))


def filter_price_band(lines: DataFrame, low: Price, high: Price) -> DataFrame:
    """Filter to lines with a unit price between `low` and `high`, inclusive."""
    return lines.filter(col("unit_price").between(_to_decimal(low), _to_decimal(high)))


def lines_in_band(
    spark: SparkSession, data_dir: str, low: Price = 100, high: Price = 110
) -> DataFrame:
    """Return the lines in a price band, unsorted."""
    return filter_price_band(read_table(spark, data_dir, "order_detail"), low, high)


def products_in_band(
    spark: SparkSession, data_dir: str, low: Price = 100, high: Price = 12500
) -> DataFrame:
    """Register the table function `price_band(low, high)` and count a band's lines by product."""
    PRICE_BAND.define(spark, lines=read_table(spark, data_dir, "order_detail"))
    band_lines = spark.sql(
        f"select * from price_band({_to_decimal(low)}, {_to_decimal(high)})"
    )
    return band_lines.groupBy("product_id").agg(count("*").alias("line_count"))


def price_band_lines(
    spark: SparkSession, data_dir: str, low: Price = 100, high: Price = 12600
) -> DataFrame:
    """Return the lines in a price band, sorted by ascending line total with nulls first.

    Lines with equal totals share a `sort_rank`.
    """
    lines = filter_price_band(read_table(spark, data_dir, "order_detail"), low, high)
    return sort_with_rank(lines, col("line_total"), "detail_id", "sort_rank")


def write_band_listings(
    lines: DataFrame, warehouse: Warehouse, low: Price, highs: Sequence[int]
) -> Table:
    """Overwrite `band_listings` with one partition per band and files sorted by line total.

    Only the widest band is sorted. Each task then keeps one file writer open per band and writes
    its lines to every matching band, preserving the sort order.
    """
    band_lines = (
        cluster_by(filter_price_band(lines, low, max(highs)), "line_total", "detail_id")
        .withColumn("band_high", explode(lit(sorted(set(highs)))))
        .filter("unit_price <= band_high")
    )
    listings_table = warehouse.table("band_listings", partition="band_high")
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(highs) + 1)}
    with session_settings(warehouse.spark, writer_conf):
        listings_table.replace(band_lines)
    return listings_table


def price_band_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    low: Price = 100,
    highs: Sequence[int] = (110, 12500, 12600, 52500),
) -> DataFrame:
    """Write the sorted lines for each price band and return summary statistics per band."""
    lines = read_table(spark, data_dir, "order_detail")
    listings = write_band_listings(lines, Warehouse(spark, out_dir), low, highs).read()
    all_bands = spark.range(1).select(explode(lit(list(highs))).alias("band_high"))
    return (
        listings.unionByName(all_bands, allowMissingColumns=True)
        .groupBy("band_high")
        .agg(
            count("sales_order_id").alias("line_count"),
            count_distinct("sales_order_id").alias("order_count"),
            F.min("line_total").alias("min_total"),
            F.max("line_total").alias("max_total"),
            F.sum("line_total").cast(MONEY_SUM).alias("sum_total"),
        )
    )


def write_line_layout(lines: DataFrame, warehouse: Warehouse, column: str) -> Table:
    """Overwrite `lines_by_<column>` with all lines, clustered by `column` for data skipping."""
    clustered_table = warehouse.table(f"lines_by_{column}")
    clustered_table.replace(cluster_by(lines, column, "detail_id"))
    return clustered_table


def price_range_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    low: Price = 100,
    high: Price = 110,
) -> DataFrame:
    """Write the lines clustered by unit price and read a narrow band without a full scan."""
    lines = read_table(spark, data_dir, "order_detail")
    clustered_table = write_line_layout(lines, Warehouse(spark, out_dir), "unit_price")
    return filter_price_band(clustered_table.read(), low, high)
