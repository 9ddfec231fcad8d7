"""Order line lookups, pricing and aggregations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, nullifzero

from tillwatch.functions.money import money_divide, scale_amount
from tillwatch.plans.orders.bulk import BULK_QUANTITY, bulk_lines, with_headers
from tillwatch.plans.orders.price_bands import Price, filter_price_band
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import MONEY, MONEY_SUM


def find_lines(
    spark: SparkSession,
    data_dir: str,
    band: tuple[Price, Price] | None = (100, 12600),
    above: int | None = BULK_QUANTITY,
    product_id: int | None = None,
) -> DataFrame:
    """Filter lines by price band, quantity threshold and product. Pass None to skip a filter."""
    lines = read_table(spark, data_dir, "order_detail")
    if band is not None:
        lines = filter_price_band(lines, *band)
    if above is not None:
        lines = bulk_lines(lines, above)
    if product_id is not None:
        lines = lines.filter(col("product_id") == product_id)
    return lines


def lines_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort lines by ascending total (nulls first), then by ID to avoid skew on frequent totals."""
    return read_table(spark, data_dir, "order_detail").orderBy(
        "line_total", "detail_id"
    )


def lines_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order date and account number to each line, dropping lines without a header."""
    lines = read_table(spark, data_dir, "order_detail")
    return with_headers(lines, read_table(spark, data_dir, "order_header")).select(
        *lines.columns, "order_date", "account_number"
    )


def line_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's list-price value, discount amount and billed amount."""
    return read_table(spark, data_dir, "order_detail").selectExpr(
        "detail_id",
        f"cast(order_qty * unit_price as {MONEY_SUM}) as list_value",
        f"cast(order_qty * unit_price * ifnull(unit_discount, 0BD) as {MONEY_SUM}) as discount",
        "line_total as billed",
    )


def net_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's billed price per unit, or null for cancelled (zero-quantity) lines."""
    lines = read_table(spark, data_dir, "order_detail")
    return lines.withColumn("units", nullifzero("order_qty").cast(MONEY)).select(
        "detail_id",
        "unit_price",
        money_divide("line_total", "units").alias("net_unit_price"),
    )


def repriced_lines(
    spark: SparkSession, data_dir: str, factor: Decimal | float = Decimal("1.035")
) -> DataFrame:
    """Return each line's unit price and total multiplied by `factor`."""
    factor_col = lit(Decimal(str(factor)))
    return read_table(spark, data_dir, "order_detail").select(
        "detail_id",
        scale_amount("unit_price", factor_col).alias("unit_price"),
        scale_amount("line_total", factor_col).alias("line_total"),
    )


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantities and line totals by product, sorted by descending total."""
    return (
        read_table(spark, data_dir, "order_detail")
        .groupBy("product_id")
        .agg(
            F.sum("order_qty").alias("order_qty"),
            F.sum("line_total").alias("line_total"),
        )
        .orderBy(desc_nulls_last("line_total"), "product_id")
    )
