"""Forward-filling of null exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillwatch.functions.money import money_divide
from tillwatch.operators.ranges import preceding_frame
from tillwatch.sources.inputs import read_table


def find_fallback_rates(rates_df: DataFrame) -> DataFrame:
    """For each null rate, find its currency's latest positive rate from an earlier day, if any.

    Ties on that day go to the highest id. The lookback window runs over one row per currency and
    day, which avoids joining each null rate to all earlier rates.
    """
    daily_keys = ["currency_code", "rate_date"]
    candidate_rate = struct("rate_date", "currency_rate_id", "average_rate")
    lookback_window = preceding_frame(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    fallback_rates_df = (
        rates_df.groupBy(*daily_keys)
        .agg(F.max(when(col("average_rate") > 0, candidate_rate)).alias("offer"))
        .select(*daily_keys, F.max("offer").over(lookback_window).alias("used"))
    )
    return (
        rates_df.filter("average_rate is null")
        .join(fallback_rates_df, daily_keys)
        .selectExpr(
            "currency_rate_id",
            "currency_code",
            "used.currency_rate_id as used_rate_id",
            "used.average_rate as used_rate",
            "datediff(rate_date, used.rate_date) as age_days",
        )
    )


def rate_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert orders that reference a null rate using their currency's latest earlier rate.

    Orders with no fallback rate are retained with nulls.
    """
    fallback_rates_df = find_fallback_rates(
        read_table(spark, data_dir, "currency_rate")
    )
    return (
        read_table(spark, data_dir, "order_header")
        .join(fallback_rates_df, "currency_rate_id")
        .select(
            "sales_order_id",
            "currency_code",
            "used_rate_id",
            "used_rate",
            "age_days",
            money_divide("sub_total", "used_rate").alias("base_amount"),
        )
    )
