"""A large order table generated from scaled copies of real orders, for load-testing conversions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tillwatch.functions.draws import portable_uniform
from tillwatch.functions.money import CONVERT_CURRENCY, scale_amount
from tillwatch.operators.ordered import with_row_number
from tillwatch.operators.ranges import RangeBounds
from tillwatch.plans.currency.conversion import inline_base_amount, with_rates
from tillwatch.session import get_parallelism
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import MONEY
from tillwatch.sources.scratch import stage
from tillwatch.sources.stored import Table, Warehouse

BIG_ORDERS_SCHEMA = f"""
    big_order_id bigint, copy_no int, source_order_id bigint, currency_rate_id bigint,
    average_rate {MONEY}, factor decimal(7,6), sub_total {MONEY}"""

DEFAULT_SEED = "m"

_COPIED_COLUMNS = ("sales_order_id", "currency_rate_id", "sub_total")


def generate_scaled_copies(
    orders_df: DataFrame, copy_numbers: Sequence[int], seed: str
) -> DataFrame:
    """Replicate each order once per copy, scaling its subtotal by that copy's factor in [1, 2)."""

    def build_copy_struct(copy_no: int) -> Column:
        """Build a `copy_no` and `factor` struct that the optimizer constant-folds."""
        factor = (1 + portable_uniform(lit(copy_no), seed)).cast("decimal(7,6)")
        return struct(lit(copy_no).alias("copy_no"), factor.alias("factor"))

    replicated_df = orders_df.select(
        "*", inline(array(*map(build_copy_struct, copy_numbers)))
    )
    return replicated_df.withColumn("sub_total", scale_amount("sub_total", "factor"))


def scaled_order_copies(
    spark: SparkSession, data_dir: str, copies: int = 30, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Generate scaled order copies on the fly, for tests that need no new ids or stored table."""
    orders_df = read_table(spark, data_dir, "order_header").select(*_COPIED_COLUMNS)
    return generate_scaled_copies(orders_df, range(1, copies + 1), seed)


def write_big_orders(
    headers_df: DataFrame,
    rates_df: DataFrame,
    warehouse: Warehouse,
    copies: int,
    copies_per_append: int,
    seed: str = DEFAULT_SEED,
) -> Table:
    """Overwrite `big_orders` with scaled copies of the rated orders, assigning consecutive ids.

    Row numbers are computed once. Each copy's ids are offsets from the highest stored id, so the
    replicated rows are never shuffled. Each append is atomic.
    """
    orders_df = headers_df.select(*_COPIED_COLUMNS)
    order_count = orders_df.count()
    bounds = RangeBounds.sample(orders_df, ["sales_order_id"])
    numbered_df = with_row_number(with_rates(orders_df, rates_df), bounds, "position")
    # Write at least one file per task so that replication uses every core.
    rows_per_file = order_count // get_parallelism(warehouse.spark) + 1
    source_df = stage(numbered_df, "numbered-orders", maxRecordsPerFile=rows_per_file)

    table = warehouse.table("big_orders", key="big_order_id")
    table.create(BIG_ORDERS_SCHEMA)
    for copy_numbers in batched(range(1, copies + 1), copies_per_append):
        copy_offset = col("copy_no").cast("bigint") - copy_numbers[0]
        new_id = (table.highest_key or 0) + copy_offset * order_count + col("position")
        batch_df = generate_scaled_copies(source_df, copy_numbers, seed).withColumns(
            {"big_order_id": new_id, "source_order_id": col("sales_order_id")}
        )
        table.append(batch_df.select(table.schema.names))
    return table


def amplify_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copies: int = 30,
    copies_per_append: int = 10,
    seed: str = DEFAULT_SEED,
) -> DataFrame:
    """Build a keyed table from randomly scaled copies of the orders with their rates."""
    headers_df = read_table(spark, data_dir, "order_header")
    rates_df = read_table(spark, data_dir, "currency_rate")
    warehouse = Warehouse(spark, out_dir)
    return write_big_orders(
        headers_df, rates_df, warehouse, copies, copies_per_append, seed
    ).read()


def converted_sales_total(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, copies: int = 30
) -> DataFrame:
    """Build `big_orders` and sum its converted subtotals under the inline and function rules."""
    big_orders_df = amplify_orders(
        spark, data_dir, out_dir, copies, copies_per_append=max(copies, 1)
    )
    CONVERT_CURRENCY.define(spark)
    converted_df = big_orders_df.select(
        inline_base_amount().alias("inline_amount"),
        CONVERT_CURRENCY("sub_total", "average_rate").alias("function_amount"),
    )
    return converted_df.agg(
        count("*").alias("row_count"),
        F.sum("inline_amount").alias("inline_total"),
        F.sum("function_amount").alias("function_total"),
    )
