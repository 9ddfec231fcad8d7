"""Ingest raw sales: cast columns, reject invalid rows and assign ids to valid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tillwatch.functions.casts import try_amount, try_date
from tillwatch.functions.dates import TimestampLike
from tillwatch.operators.ordered import with_row_number
from tillwatch.operators.periods import split_by_time
from tillwatch.operators.ranges import RangeBounds
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage
from tillwatch.sources.stored import Table, Warehouse

ARRIVAL_ORDER = ("received_at", "intake_id")


def cast_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each raw sale would be cast, column by column, without loading anything."""
    typed_sales = read_table(spark, data_dir, "sale_intake").select(
        "intake_id",
        "sold_at",
        try_date("sold_at").alias("sale_date"),
        try_amount("total").alias("total"),
        try_amount("freight").alias("freight"),
    )
    return typed_sales.distinct()


def validate_intake(raw_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw sales into typed valid rows and invalid rows with raw values and a `problem`.

    Nulls are valid. `problem` names the first column whose non-null value fails to cast.
    """
    casts = {
        "sold_at": try_date("sold_at"),
        "total": try_amount("total"),
        "freight": try_amount("freight"),
    }
    failed_column = coalesce(
        *(
            when(col(name).isNotNull() & value.isNull(), name)
            for name, value in casts.items()
        )
    )
    valid = raw_sales.filter(failed_column.isNull()).select(
        "intake_id",
        "received_at",
        casts["sold_at"].alias("sale_date"),
        casts["total"].alias("total"),
        casts["freight"].alias("freight"),
    )
    return valid, raw_sales.withColumn("problem", failed_column).filter(
        "problem is not null"
    )


def typed_sale_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid raw sales into `typed_sales` and invalid ones into `rejected_sales`.

    Returns one row per message, with its typed values or its rejection reason.
    """
    valid, invalid = validate_intake(read_table(spark, data_dir, "sale_intake"))
    warehouse = Warehouse(spark, out_dir)
    typed_table = warehouse.table("typed_sales")
    rejected_table = warehouse.table("rejected_sales")
    typed_table.replace(valid.dropDuplicates(["intake_id"]))
    rejected_table.replace(invalid.dropDuplicates(["intake_id"]))
    rejections = rejected_table.read().select("intake_id", "problem")
    return (
        typed_table.read()
        .drop("received_at")
        .unionByName(rejections, allowMissingColumns=True)
    )


def append_with_ids(table: Table, raw_sales: DataFrame) -> None:
    """Append new valid sales, assigning ids that continue from the table's maximum `sale_id`.

    Ids are consecutive in arrival order. Messages that are already stored are skipped, so loads
    are idempotent and may overlap.
    """
    valid, _ = validate_intake(raw_sales)
    existing_ids = table.read().select("intake_id").filter("intake_id is not null")
    new_sales = stage(
        valid.dropDuplicates(["intake_id"]).join(existing_ids, "intake_id", "anti"),
        "new-sales",
    )
    numbered = with_row_number(
        new_sales, RangeBounds.sample(new_sales, ARRIVAL_ORDER), "sale_id"
    )
    sale_id = col("sale_id") + (table.highest_key or 0)
    table.append(numbered.withColumn("sale_id", sale_id).drop("received_at"))


def identity_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[TimestampLike] = ("2023-12-01",),
) -> DataFrame:
    """Append raw sales to `numbered_sales` in one batch per arrival period, and return them.

    The table is initialized from the ledger. Later runs continue from its existing contents.
    """
    table = Warehouse(spark, out_dir).table("numbered_sales", key="sale_id")
    if not table.exists():
        ledger = read_table(spark, data_dir, "sale_ledger")
        table.replace(ledger.selectExpr("*", "bigint(null) as intake_id"))
    for batch in split_by_time(
        read_table(spark, data_dir, "sale_intake"), "received_at", cuts
    ):
        append_with_ids(table, batch)
    appended = table.read().filter("intake_id is not null")
    return appended.select("sale_id", "intake_id", "sale_date", "total", "freight")
