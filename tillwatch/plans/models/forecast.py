"""Forecast daily sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    dayofweek,
    explode,
    expr,
    lit,
    median,
    try_divide,
    when,
)

from tillwatch.functions.money import sum_amounts
from tillwatch.operators.calendar import fill_missing_days
from tillwatch.sources.inputs import read_table

# Exactly 52 weeks, so that weekdays align from year to year.
_YEAR_DAYS = 364
_BASELINE_DAYS = 28


def daily_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: str | dt.date = "2023-12-04",
    days: int = 28,
) -> DataFrame:
    """Forecast daily sales starting at `first_day`, using only earlier data.

    The model forecasts the sale count, which is more stable than the total. It multiplies the
    baseline level of the last four weeks by a weekday factor and by the seasonal change over the
    same weeks in all prior years. Each is a median, so peak days and closed days don't distort it.
    The count is converted to a total using the weekday's mean sale amount over the last year.
    """
    if not 0 < days <= _YEAR_DAYS - _BASELINE_DAYS:
        raise ValueError(f"days must be from 1 to {_YEAR_DAYS - _BASELINE_DAYS}")
    start_date = dt.date.fromisoformat(str(first_day))
    end_date = start_date + dt.timedelta(days - 1)
    sale_date = col("sale_date")
    sales = read_table(spark, data_dir, "sale_ledger").filter(sale_date <= end_date)
    horizon_bounds = spark.range(1).select(
        explode(lit([start_date, end_date])).alias("sale_date")
    )
    daily_sales = (
        sales.unionByName(horizon_bounds, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(
            F.count("total").alias("sale_count"),
            coalesce(sum_amounts("total"), lit(0)).alias("actual_total"),
        )
    )
    series = fill_missing_days(daily_sales, "sale_date").withColumns(
        {
            "known_count": when(sale_date < start_date, col("sale_count")),
            "known_total": when(
                sale_date < start_date, col("actual_total").cast("double")
            ),
            "days_back": datediff(lit(end_date), sale_date),
        }
    )
    return (
        _with_forecast(series, days)
        .filter(sale_date >= start_date)
        .select("sale_date", "actual_total", "forecast_total")
        .orderBy("sale_date")
    )


def _median_or_one(value: Column, window: WindowSpec) -> Column:
    return coalesce(median(value).over(window), lit(1.0))


def _with_forecast(series: DataFrame, horizon: int) -> DataFrame:
    """Decompose a gap-free daily series and forecast its last `horizon` (unobserved) days."""
    count = col("known_count")
    weekday_factor = col("weekday_share")
    weekday = dayofweek("sale_date")
    year = expr(f"days_back div {_YEAR_DAYS}")
    weekday_window = Window.partitionBy(weekday)
    year_window = Window.partitionBy(year)
    weekday_year_window = Window.partitionBy(weekday, year)
    moving_avg = avg(count).over(Window.orderBy("sale_date").rowsBetween(-3, 3))
    offset = col("days_back") % _YEAR_DAYS
    level = try_divide(count, weekday_factor)
    in_baseline = offset.between(horizon, horizon + _BASELINE_DAYS - 1)
    in_horizon = offset < horizon
    seasonal_factor = _median_or_one(
        when(offset == 0, try_divide("ahead", "base")), Window.partitionBy()
    )
    mean_sale = try_divide(
        F.sum("known_total").over(weekday_year_window),
        F.sum(count).over(weekday_year_window),
    )
    forecast = col("base") * weekday_factor * seasonal_factor * col("mean_sale")
    return (
        series.withColumn("share_of_week", try_divide(count, moving_avg))
        .withColumn(
            "weekday_share", _median_or_one(col("share_of_week"), weekday_window)
        )
        .withColumns(
            {
                "base": median(when(in_baseline, level)).over(year_window),
                "ahead": median(when(in_horizon, level)).over(year_window),
                "mean_sale": mean_sale,
            }
        )
        .withColumn("forecast_total", coalesce(forecast, lit(0.0)))
    )
