"""Bulk order reports. A bulk order has at least one line whose quantity exceeds a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.operators.joins import fits_broadcast, lookup_join
from tillwatch.operators.ordered import sort_with_rank
from tillwatch.operators.ranges import RangeBounds
from tillwatch.plans.currency.conversion import base_amount, with_rates
from tillwatch.plans.orders.price_bands import write_line_layout
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage
from tillwatch.sources.stored import Warehouse

BULK_QUANTITY = 5
SELECTIVE_QUANTITY = 40
HEADER_COLUMNS = (
    "sales_order_id",
    "order_date",
    "purchase_order_number",
    "account_number",
    "sub_total",
)


def bulk_lines(lines: DataFrame, above: int) -> DataFrame:
    """Filter to lines with a quantity strictly greater than `above`."""
    return lines.filter(col("order_qty") > above)


def with_headers(lines: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Join lines to their order headers, splitting skewed orders across multiple tasks.

    There is no join hint, so Spark picks the join strategy from the actual sizes at runtime.
    """
    return lookup_join(
        lines,
        headers,
        RangeBounds.sample(lines, ["detail_id"], ["sales_order_id"]),
        how,
    )


def stage_order_keys(lines: DataFrame) -> DataFrame:
    """Stage each line's ID and order key for the current run to avoid rescanning the lines."""
    return stage(lines.select("sales_order_id", "detail_id"), "order-keys")


def bulk_order_lines(
    spark: SparkSession, data_dir: str, above: int = BULK_QUANTITY
) -> DataFrame:
    """Return the bulk order lines. Lines with a null quantity are excluded."""
    return bulk_lines(read_table(spark, data_dir, "order_detail"), above)


def bulk_order_keys(
    spark: SparkSession, data_dir: str, above: int = BULK_QUANTITY
) -> DataFrame:
    """Stage the order key of every bulk line, including duplicates, for the current run only."""
    return stage_order_keys(bulk_order_lines(spark, data_dir, above)).select(
        "sales_order_id"
    )


def bulk_order_headers(
    spark: SparkSession, data_dir: str, above: int = BULK_QUANTITY
) -> DataFrame:
    """Return one order header row per bulk line.

    The join keys are staged first, so the join is planned on their actual size for any threshold.
    """
    order_keys = stage_order_keys(bulk_order_lines(spark, data_dir, above))
    return with_headers(order_keys, read_table(spark, data_dir, "order_header")).select(
        *HEADER_COLUMNS
    )


def rare_bulk_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    above: int = SELECTIVE_QUANTITY,
) -> DataFrame:
    """Write the lines clustered by quantity and read the high-quantity ones without a full scan."""
    lines = read_table(spark, data_dir, "order_detail")
    clustered_table = write_line_layout(lines, Warehouse(spark, out_dir), "order_qty")
    return bulk_lines(clustered_table.read(), above)


def rare_bulk_order_headers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    above: int = SELECTIVE_QUANTITY,
) -> DataFrame:
    """Return one header row per high-quantity line, using the table clustered by quantity."""
    order_keys = rare_bulk_lines(spark, data_dir, out_dir, above).select(
        "sales_order_id", "detail_id"
    )
    headers = read_table(spark, data_dir, "order_header")
    # Clustering makes the count cheap. Broadcast a small key set to avoid shuffling the headers.
    if fits_broadcast(order_keys):
        return headers.join(broadcast(order_keys), "sales_order_id").select(
            *HEADER_COLUMNS
        )
    return with_headers(order_keys, headers).select(*HEADER_COLUMNS)


def bulk_account_ranking(
    spark: SparkSession, data_dir: str, above: int = BULK_QUANTITY
) -> DataFrame:
    """Rank accounts by the base-currency value of their bulk orders, counting each order once.

    Account numbers are matched exactly. Orders with a null account number form a single group.
    """
    order_totals = (
        bulk_lines(read_table(spark, data_dir, "order_detail"), above)
        .groupBy("sales_order_id")
        .agg(count("*").alias("line_count"), F.sum("order_qty").alias("quantity"))
    )
    orders = read_table(spark, data_dir, "order_header").join(
        order_totals, "sales_order_id"
    )
    account_totals = (
        with_rates(orders, read_table(spark, data_dir, "currency_rate"))
        .groupBy("account_number")
        .agg(
            count("*").alias("bulk_orders"),
            F.sum("line_count").alias("bulk_lines"),
            F.sum("quantity").alias("bulk_qty"),
            sum_or_zero(base_amount()).alias("base_total"),
        )
    )
    account_totals = stage(account_totals, "bulk-accounts")
    return sort_with_rank(
        account_totals, -col("base_total"), "account_number", "account_rank"
    )
