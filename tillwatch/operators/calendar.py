"""Time series with one row per calendar day or month.

The row count is bounded by the date range regardless of the source table's size, so an
unpartitioned window over the series stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lead,
    month,
    sequence,
    unix_date,
    when,
)

from tillwatch.functions.dates import months


def fill_missing_days(daily: DataFrame, date_col: str) -> DataFrame:
    """Add the missing dates between the first and the last, with 0 in every other column."""
    next_day = lead(date_col).over(Window.orderBy(date_col))
    exploded = daily.withColumn(
        "_through", coalesce(date_sub(next_day, 1), date_col)
    ).withColumn("_day", explode(sequence(unix_date(date_col), unix_date("_through"))))
    is_original = col("_day") == unix_date(date_col)
    measures = [name for name in daily.columns if name != date_col]
    return exploded.select(
        date_from_unix_date("_day").alias(date_col),
        *(when(is_original, col(name)).otherwise(0).alias(name) for name in measures),
    )


def aggregate_by_month_of_year(
    df: DataFrame, date_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate across years into twelve ordered rows with month names. Empty months get nulls."""
    monthly = df.groupBy(month(date_col).alias("month_id")).agg(*aggregates)
    all_months = months(df.sparkSession).join(broadcast(monthly), "month_id", "left")
    return all_months.coalesce(1).orderBy("month_id")
