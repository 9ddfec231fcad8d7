"""Daily and monthly sales aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from tillwatch.functions.money import sum_amounts
from tillwatch.operators.calendar import aggregate_by_month_of_year, fill_missing_days
from tillwatch.operators.ranges import running_frame
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import AMOUNT_SUM


def sale_totals() -> list[Column]:
    """Return aggregate expressions that count sales and sum non-null totals and freight."""
    return [
        count("*").alias("sale_count"),
        sum_amounts("total").alias("total"),
        sum_amounts("freight").alias("freight"),
    ]


def daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sale count, total and freight by date. Null dates form a single group."""
    return sales.groupBy("sale_date").agg(*sale_totals())


def rank_days(sales: DataFrame) -> DataFrame:
    """Rank and sort days by descending total, nulls last. Ties share a `sales_rank`.

    The unpartitioned window runs after aggregation, so its size is bounded by the number of days.
    """
    total_desc = col("total").desc_nulls_last()
    rank = F.rank().over(Window.orderBy(total_desc)).cast("bigint")
    ranked_days = daily_totals(sales).select(
        "sale_date", "total", "freight", rank.alias("sales_rank")
    )
    return ranked_days.orderBy(total_desc)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's sale count, total and freight per day."""
    return daily_totals(read_table(spark, data_dir, "sale_ledger"))


def daily_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and freight per day and rank the days by sales total."""
    return rank_days(read_table(spark, data_dir, "sale_ledger"))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with a 7-day rolling total, running total and week-over-week change.

    Days without sales are filled with 0. `week_change` is null for the first seven days.
    """
    sales = read_table(spark, data_dir, "sale_ledger").filter("sale_date is not null")
    daily_df = daily_totals(sales).selectExpr(
        "sale_date", "sale_count", "coalesce(total, 0) as total"
    )
    date_window = Window.orderBy("sale_date")
    return fill_missing_days(daily_df, "sale_date").withColumns(
        {
            "week_total": F.sum("total")
            .over(date_window.rowsBetween(-6, 0))
            .cast(AMOUNT_SUM),
            "running_total": F.sum("total")
            .over(running_frame(date_window))
            .cast(AMOUNT_SUM),
            "week_change": (col("total") - lag("total", 7).over(date_window)).cast(
                AMOUNT_SUM
            ),
        }
    )


def peak_sales_days(spark: SparkSession, data_dir: str, factor: float = 2) -> DataFrame:
    """Return days whose total exceeds `factor` times their month's mean over days with sales."""
    return spark.sql(
        """
        with in_month as (
            select sale_date, total,
                   sum(total) over month as month_total, count(total) over month as selling_days
            from {days}
            where sale_date is not null
            window month as (partition by trunc(sale_date, 'month')))
        select sale_date, total, cast(month_total as decimal(22,2)) as month_total, selling_days
        from in_month
        where total * selling_days > month_total * :factor""",
        args={"factor": factor},
        days=daily_sales(spark, data_dir),
    )


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month of year (January to December) across all years.

    Registers the table function `months()`, which supplies the months.
    """
    sales = read_table(spark, data_dir, "sale_ledger")
    return aggregate_by_month_of_year(sales, "sale_date", *sale_totals()).fillna(
        0, "sale_count"
    )
