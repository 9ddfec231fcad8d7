"""Streaming jobs for sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillwatch.functions.money import sum_amounts
from tillwatch.plans.loading.intake import validate_intake
from tillwatch.plans.sales.daily import sale_totals
from tillwatch.sources.stored import LoadId
from tillwatch.streaming.runs import StreamRun


def stream_daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain each day's sale count, totals and largest sale in `live_daily_sales`."""
    run = StreamRun(spark, "live_daily_sales", data_dir, out_dir, **options)
    sales = run.read("sale_ledger")
    daily_df = sales.groupBy("sale_date").agg(
        *sale_totals(), F.max("total").alias("largest_sale")
    )
    return run.maintain(daily_df, ["sale_date"])


def stream_sale_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Deduplicate, validate and ingest raw sales.

    Valid rows are cast and written to `ingested_sales`; invalid rows are kept in raw form in
    `quarantined_sales`. Returns both row counts and the loaded amounts per received date.
    """
    run = StreamRun(spark, "sale_ingest", data_dir, out_dir, **options)
    raw_sales = run.read("sale_intake")
    valid_df, invalid_df = validate_intake(raw_sales)
    ingested = run.table("ingested_sales", valid_df.schema)
    quarantined = run.table("quarantined_sales", invalid_df.schema)

    def write_batch(batch_df: DataFrame, load: LoadId) -> None:
        for table, df in zip((ingested, quarantined), validate_intake(batch_df)):
            table.append(df, load)

    run.process_once_each(raw_sales, "intake_id", write_batch)
    validation_errors = quarantined.read().select("received_at", "problem")
    return (
        ingested.read()
        .unionByName(validation_errors, allowMissingColumns=True)
        .groupBy(col("received_at").cast("date").alias("received_date"))
        .agg(
            count_if(col("problem").isNull()).alias("loaded"),
            count("problem").alias("quarantined"),
            sum_amounts("total").alias("total"),
            sum_amounts("freight").alias("freight"),
        )
    )
