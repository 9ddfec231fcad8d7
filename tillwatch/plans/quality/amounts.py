"""Reconciliation of stored amounts against recomputed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import MONEY_SUM


def line_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose stored total is null or differs from quantity times discounted price.

    The expected total is computed exactly and rounded once. Lines with a null quantity or price
    can't be validated and are skipped.
    """
    expected_expr = (
        f"cast(order_qty * unit_price * ifnull(1 - unit_discount, 1BD) as {MONEY_SUM})"
    )
    return (
        read_table(spark, data_dir, "order_detail")
        .filter("order_qty is not null and unit_price is not null")
        .selectExpr(
            "detail_id",
            "sales_order_id",
            "line_total",
            f"{expected_expr} as expected_total",
        )
        .filter("line_total is distinct from expected_total")
        .withColumn("difference", expr("line_total - expected_total").cast(MONEY_SUM))
    )


def order_subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no header, no lines, null amounts or mismatched header and line totals."""
    headers = read_table(spark, data_dir, "order_header").selectExpr(
        "sales_order_id", "sub_total", "true as has_header"
    )
    line_totals = (
        read_table(spark, data_dir, "order_detail")
        .groupBy("sales_order_id")
        .agg(count("*").alias("line_count"), F.sum("line_total").alias("lines_total"))
    )
    finding_expr = """case
        when has_header is null then 'no_header'
        when line_count is null then 'no_lines'
        when sub_total is null or lines_total is null then 'null_amount'
        when sub_total != lines_total then 'mismatch' end"""
    return (
        headers.join(line_totals, "sales_order_id", "full")
        .selectExpr(
            "sales_order_id",
            f"{finding_expr} as finding",
            "sub_total",
            "ifnull(line_count, 0) as line_count",
            "lines_total",
            f"cast(sub_total - lines_total as {MONEY_SUM}) as difference",
        )
        .filter("finding is not null")
    )
