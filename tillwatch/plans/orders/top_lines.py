"""Top-N lines per order, exposed as a SQL table function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.named import SqlFunction
from tillwatch.operators.top import prefilter_top_n_per_group
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import MONEY

LARGEST_LINES = SqlFunction(
    name="largest_lines",
    parameters="order_id bigint, line_count int",
    returns=f"table(place int, detail_id bigint, product_id bigint, line_total {MONEY})",
    body="""
        select place, detail_id, product_id, line_total
        from (
            select *, row_number() over (
                partition by sales_order_id order by line_total desc nulls last, detail_id
            ) as place
            from {lines})
        where sales_order_id = order_id and place <= line_count""",
)


def order_top_lines(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the top `count` lines of each order by line total.

    An order without lines gets one row with `place` 0. Registers the table function
    `largest_lines(order_id, line_count)`, whose per-order call Spark decorrelates into one join.
    For any `count`, skewed orders are first prefiltered across multiple tasks.
    """
    columns = "sales_order_id", "detail_id", "product_id", "line_total"
    lines = read_table(spark, data_dir, "order_detail").select(*columns)
    sort_keys = col("line_total").desc_nulls_last(), col("detail_id")
    LARGEST_LINES.define(
        spark,
        lines=prefilter_top_n_per_group(lines, ["sales_order_id"], count, sort_keys),
    )
    top_lines = spark.sql(
        f"""
        select sales_order_id, order_date, ifnull(place, 0) as place,
               detail_id, product_id, line_total
        from {{headers}} left join lateral largest_lines(sales_order_id, {int(count)})""",
        headers=read_table(spark, data_dir, "order_header"),
    )
    # The query already inlined the function. Redefine it unfiltered, as later callers may need more lines.
    LARGEST_LINES.define(spark, lines=lines)
    return top_lines
