"""Synthetic sales data for load tests. The same seed produces the same rows on any cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.dates import (
    TimestampLike,
    timestamp_literal,
    now,
    subtract_days,
)
from tillwatch.functions.draws import uniform
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import AMOUNT

# Upper bounds for a generated sale's age in days, total and freight.
MAX_AGE_DAYS = 1233
MAX_TOTAL = 891829
MAX_FREIGHT = 891


def generate_sales_for_ids(
    ids: DataFrame, as_of: TimestampLike | None = None, seed: str = "sales"
) -> DataFrame:
    """Generate one sale per `sale_id`.

    Amounts are uniformly distributed, and dates fall before `as_of` (default: now).
    """
    as_of_ts = timestamp_literal(as_of or now(ids.sparkSession))
    age_days = uniform("sale_id", f"{seed}:age") * MAX_AGE_DAYS
    return ids.select(
        "sale_id",
        subtract_days(as_of_ts, age_days).cast("date").alias("sale_date"),
        (uniform("sale_id", f"{seed}:total") * MAX_TOTAL).cast(AMOUNT).alias("total"),
        (uniform("sale_id", f"{seed}:freight") * MAX_FREIGHT)
        .cast(AMOUNT)
        .alias("freight"),
    )


def generate_sales(
    spark: SparkSession,
    count: int,
    as_of: TimestampLike | None = None,
    seed: str = "sales",
) -> DataFrame:
    """Generate `count` random sales with sequential IDs starting at 1."""
    return generate_sales_for_ids(
        spark.range(1, count + 1).select(col("id").alias("sale_id")), as_of, seed
    )


def synthetic_ledger(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike | None = None,
    seed: str = "sales",
) -> DataFrame:
    """Generate a synthetic ledger with the same IDs and row count but random dates and amounts."""
    return generate_sales_for_ids(
        read_table(spark, data_dir, "sale_ledger"), as_of, seed
    )
