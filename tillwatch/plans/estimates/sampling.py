"""Estimates from a reproducible random sample of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year

from tillwatch.functions.draws import portable_uniform, uniform
from tillwatch.functions.numbers import sum_or_zero
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import AMOUNT_SUM
from tillwatch.sources.stored import Warehouse


def sample_sales(sales_df: DataFrame, one_in: int, seed: str) -> DataFrame:
    """Sample each sale with probability 1 / `one_in`, determined only by its id and the seed."""
    return sales_df.filter(uniform("sale_id", seed) * one_in < 1)


def audit_draws(spark: SparkSession, data_dir: str, seed: str = "audit") -> DataFrame:
    """Assign each sale a pseudorandom number that an auditor can reproduce without Spark."""
    sales_df = read_table(spark, data_dir, "sale_ledger")
    return sales_df.select("sale_id", portable_uniform("sale_id", seed).alias("draw"))


def sampled_sales_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    one_in: int = 10,
    seed: str = "sample",
) -> DataFrame:
    """Write a random sample to `sale_sample` and estimate yearly counts and totals from it."""
    sample_table = Warehouse(spark, out_dir).table("sale_sample")
    sample_table.replace(
        sample_sales(read_table(spark, data_dir, "sale_ledger"), one_in, seed)
    )
    return (
        sample_table.read()
        .filter("sale_date is not null")
        .groupBy(year("sale_date").alias("sale_year"))
        .agg(
            count("*").alias("sample_rows"),
            (count("*") * one_in).alias("est_count"),
            (sum_or_zero("total") * one_in).cast(AMOUNT_SUM).alias("est_total"),
        )
    )
