"""Control totals and full table extracts for reconciliation with other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.dates import INCLUSIVE_DAYS, TimestampLike, now
from tillwatch.plans.sales.daily import sale_totals
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import AMOUNT_SUM
from tillwatch.sources.stored import LoadId, Warehouse

JOURNAL_SCHEMA = f"""
    taken_at timestamp_ntz, table_name string, first_day date, last_day date, day_count int,
    sale_count bigint, total {AMOUNT_SUM}, freight {AMOUNT_SUM}"""


def table_extract(
    spark: SparkSession, data_dir: str, table: str = "sale_ledger"
) -> DataFrame:
    """Return all rows and columns of an input table with its declared schema."""
    return read_table(spark, data_dir, table)


def text_extract(
    spark: SparkSession, data_dir: str, table: str = "sale_ledger"
) -> DataFrame:
    """Cast all columns of an input table to string, for systems without decimal or date types."""
    df = read_table(spark, data_dir, table)
    return df.select(*(col(name).cast("string") for name in df.columns))


def ledger_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of ledger control totals: table name, date range, row count and sums."""
    INCLUSIVE_DAYS.define(spark)
    totals = read_table(spark, data_dir, "sale_ledger").agg(
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        *sale_totals(),
    )
    return totals.select(
        lit("sale_ledger").alias("table_name"),
        "first_day",
        "last_day",
        INCLUSIVE_DAYS("first_day", "last_day").alias("day_count"),
        "sale_count",
        "total",
        "freight",
    )


def control_total_journal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Append ledger control totals to `control_journal`. Idempotent per `as_of` (default: now)."""
    journal = Warehouse(spark, out_dir).table("control_journal")
    if not journal.exists():
        journal.create(JOURNAL_SCHEMA)
    taken_at = str(as_of or now(spark))
    totals = ledger_control_totals(spark, data_dir).first()
    journal.insert_values([(taken_at, *totals)], load=LoadId(taken_at))
    return journal.read()
