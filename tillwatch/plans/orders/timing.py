"""Order totals over lookback windows and daily open-order counts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tillwatch.functions.dates import (
    TimestampLike,
    timestamp_literal,
    now,
    subtract_days,
)
from tillwatch.operators.calendar import fill_missing_days
from tillwatch.operators.ranges import running_frame, unbounded_frame
from tillwatch.sources.inputs import read_table

LOOK_BACK_DAYS = (0.5, 7, 30.25, 365.25, 1233)


def look_back_totals(
    orders: DataFrame,
    days_back: Sequence[float | Decimal] = LOOK_BACK_DAYS,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Count orders and sum subtotals for each lookback window ending at `as_of` (exclusive).

    `as_of` defaults to the current time. All windows are computed in a single scan.
    """
    window_end = timestamp_literal(as_of or now(orders.sparkSession))
    window_lengths = [lit(days).cast("decimal(6,2)") for days in sorted(days_back)]
    window_aggs = []
    for window_length in window_lengths:
        window_start = subtract_days(window_end, window_length)
        in_window = col("order_date") >= window_start
        window_aggs.append(
            struct(
                window_length.alias("days_back"),
                window_start.alias("window_start"),
                count_if(in_window).alias("order_count"),
                F.sum(when(in_window, col("sub_total"))).alias("sub_total"),
            )
        )
    order_date = col("order_date")
    recent_orders = orders.filter(
        (order_date >= subtract_days(window_end, window_lengths[-1]))
        & (order_date < window_end)
    )
    return recent_orders.agg(array(*window_aggs).alias("periods")).select(
        inline("periods")
    )


def trailing_order_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike | None = None,
    days_back: Sequence[float | Decimal] = LOOK_BACK_DAYS,
) -> DataFrame:
    """Aggregate orders over lookback windows (fractional days) before `as_of` (default: now)."""
    return look_back_totals(
        read_table(spark, data_dir, "order_header"), days_back, as_of
    )


def open_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, shipped and open orders per day, from the first order date to the last.

    An order is open through its ship date, or indefinitely if unshipped. Orders shipped before
    their order date are not counted. Each order produces two events regardless of its duration.
    """
    orders = read_table(spark, data_dir, "order_header").selectExpr(
        "date(order_date) as order_day", "date(ship_date) as ship_day"
    )
    events = orders.selectExpr("""stack(2,
            order_day, true, ifnull(ship_day >= order_day, true), false,
            ship_day, false, false, ship_day >= order_day
        ) as (open_date, ordered, placed, shipped)""")
    date_window = Window.orderBy("open_date")
    last_order_day = F.max(when(col("ordered") > 0, col("open_date"))).over(
        unbounded_frame(date_window)
    )
    daily_counts = (
        events.filter("ordered or shipped")
        .groupBy("open_date")
        .agg(
            *(
                count_if(event).alias(event)
                for event in ("ordered", "placed", "shipped")
            )
        )
        .withColumn("last_order_day", last_order_day)
        .filter("open_date <= last_order_day")
        .select("open_date", "placed", "shipped")
    )
    open_at_day_end = F.sum(col("placed") - col("shipped")).over(
        running_frame(date_window)
    )
    return fill_missing_days(daily_counts, "open_date").withColumn(
        "open_orders", open_at_day_end + col("shipped")
    )
