"""Order header reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillwatch.operators.calendar import aggregate_by_month_of_year
from tillwatch.operators.ordered import with_row_number
from tillwatch.operators.ranges import RangeBounds
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import MONEY
from tillwatch.sources.stored import Warehouse, together

ARCHIVE_SCHEMA = f"order_id bigint, placed_on date, shipped_on date, amount {MONEY}"


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase order ('Retail' if null) and account ('Unknown' if null)."""
    return read_table(spark, data_dir, "order_header").selectExpr(
        "sales_order_id",
        "ifnull(purchase_order_number, 'Retail') as purchase_order",
        "ifnull(account_number, 'Unknown') as account",
    )


def numbered_orders(
    spark: SparkSession, data_dir: str, first: int = 1, step: int = 1
) -> DataFrame:
    """Assign sequence numbers by order date, starting at `first` and incrementing by `step`."""
    orders = read_table(spark, data_dir, "order_header").select(
        "sales_order_id", "order_date"
    )
    range_bounds = RangeBounds.sample(orders, ["order_date", "sales_order_id"])
    numbered = with_row_number(orders, range_bounds, "order_no")
    return numbered.withColumn("order_no", first + (col("order_no") - 1) * step)


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by month of year (January to December) across all years."""
    orders = read_table(spark, data_dir, "order_header")
    monthly_counts = aggregate_by_month_of_year(
        orders, "order_date", count("*").alias("order_count")
    )
    return monthly_counts.fillna(0, "order_count")


def order_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `order_archive` with all orders at date precision and return its contents.

    Shipped and unshipped orders are written separately, so reading one group skips the other's
    files. The overwrite is atomic: an interrupted run leaves either the old or the new archive.
    """
    orders = read_table(spark, data_dir, "order_header").select(
        "sales_order_id", "order_date", "ship_date", "sub_total"
    )
    archive = Warehouse(spark, out_dir).table("order_archive", key="order_id")
    unshipped = orders.filter("ship_date is null").drop("ship_date")
    with together(archive):
        archive.create(ARCHIVE_SCHEMA)
        archive.insert(orders.filter("ship_date is not null"))
        archive.insert(unshipped, ["order_id", "placed_on", "amount"])
    return archive.read()
