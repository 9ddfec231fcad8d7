"""The warehouse sales table, its column-pruned copy and the reports derived from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tillwatch.plans.sales.daily import daily_totals
from tillwatch.plans.sales.largest import largest_sales
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.space import get_storage_stats
from tillwatch.sources.stored import Table, Warehouse

COPY_NAME = "sale_amounts"
COPY_COLUMNS = ("sale_date", "total", "freight")

_log = logging.getLogger(__name__)


def load_sales(ledger: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite `sales` with the ledger. Fails without changes on a null or duplicate `sale_id`."""
    sales_table = warehouse.table("sales", key="sale_id")
    sales_table.replace(ledger.to(StructType.fromDDL(SCHEMAS["sale_ledger"])))
    return sales_table


def stored_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the ledger into `sales`, enforcing schema and primary key, and return its contents."""
    return load_sales(
        read_table(spark, data_dir, "sale_ledger"), Warehouse(spark, out_dir)
    ).read()


def write_columnar_copy(
    sales: DataFrame, warehouse: Warehouse, name: str = COPY_NAME
) -> Table:
    """Overwrite table `name` with only the columns used by the daily report."""
    copy_table = warehouse.table(name)
    copy_table.replace(sales.select(*COPY_COLUMNS))
    return copy_table


def drop_columnar_copy(
    spark: SparkSession, out_dir: str, name: str = COPY_NAME
) -> list[str]:
    """Drop the named copy and return its unreferenced directories, which can now be deleted.

    The source table is not modified.
    """
    copy_table = Warehouse(spark, out_dir).table(name)
    copy_table.drop()
    return copy_table.unused_folders()


def columnar_copy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = COPY_NAME,
) -> DataFrame:
    """Copy the ledger's date, total and freight columns to table `name` and return its contents."""
    ledger = read_table(spark, data_dir, "sale_ledger")
    return write_columnar_copy(ledger, Warehouse(spark, out_dir), name).read()


def sales_load_and_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_count: int = 10_000,
) -> DataFrame:
    """Load the sales table and write its storage statistics, daily totals and top sales.

    Overwrites `sales`, `sales_size`, `daily_totals` and `largest_sales`. A null or duplicate
    `sale_id` fails the load and leaves the existing table unchanged. The daily totals are verified
    against a column-pruned copy, which is then dropped. Returns each day's totals and the number
    of top sales on that day.
    """
    warehouse = Warehouse(spark, out_dir)
    sales_table = load_sales(read_table(spark, data_dir, "sale_ledger"), warehouse)

    size_table = warehouse.table("sales_size")
    size_table.replace(get_storage_stats(spark, {"sales": sales_table.folders()}))
    _log.info("loaded %s", size_table.read().first().asDict())

    daily_table = warehouse.table("daily_totals")
    daily_table.replace(
        daily_totals(sales_table.read()).orderBy(col("total").desc_nulls_last())
    )
    _verify_against_copy(
        daily_table.read(),
        write_columnar_copy(sales_table.read(), warehouse, "sales_check"),
    )

    top_sales_table = warehouse.table("largest_sales")
    top_sales_table.replace(largest_sales(sales_table.read(), top_count))

    daily_top_counts = (
        top_sales_table.read().groupBy(col("sale_date").alias("top_date")).count()
    )
    return (
        daily_table.read()
        .join(daily_top_counts, expr("sale_date <=> top_date"), "left")
        .selectExpr(
            "sale_date",
            "sale_count",
            "total",
            "freight",
            "ifnull(count, 0) as top_count",
        )
    )


def _verify_against_copy(daily_df: DataFrame, copy_table: Table) -> None:
    try:
        combined_df = daily_df.unionByName(daily_totals(copy_table.read()))
        mismatch = (
            combined_df.groupBy(*daily_df.columns).count().filter("count != 2").first()
        )
    finally:
        copy_table.drop()
    if mismatch is not None:
        raise RuntimeError(
            f"the copy disagrees with the sale table on {mismatch.sale_date}"
        )
