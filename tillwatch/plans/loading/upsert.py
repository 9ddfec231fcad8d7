"""Upsert new and corrected sales into the sales table by `sale_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwatch.operators.top import latest_struct, get_latest_per_key
from tillwatch.sources.inputs import read_table
from tillwatch.sources.stored import Table, Warehouse

ENTRY_ORDER = ("received_at", "entry_id")
SALE_VALUE_COLUMNS = ("sale_date", "total", "freight")

_MAX_PARTITIONS = 4096


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each sale, dropping entries with a null `sale_id`."""
    keyed_entries = entries.filter("sale_id is not null").select(
        "sale_id", *SALE_VALUE_COLUMNS, *ENTRY_ORDER
    )
    return get_latest_per_key(keyed_entries, ["sale_id"], ENTRY_ORDER)


def open_current_sales(
    warehouse: Warehouse, ledger: DataFrame, ids_per_partition: int = 2**26
) -> Table:
    """Open the `current_sales` table, initializing it from `ledger` if it doesn't exist.

    The table is partitioned by id range, so a merge rewrites only the affected partitions.
    """
    partition_expr = f"pmod(sale_id div {int(ids_per_partition)}, {_MAX_PARTITIONS})"
    table = warehouse.table("current_sales", key="sale_id", partition=partition_expr)
    if not table.exists():
        table.replace(
            ledger.selectExpr(
                "*",
                "cast(null as timestamp_ntz) as received_at",
                "bigint(null) as entry_id",
                "true as in_ledger",
            )
        )
    return table


def upsert_entries(table: Table, entries: DataFrame) -> None:
    """Upsert the latest entry for each sale.

    Rows store their entry's `received_at` and `entry_id`, so loads are idempotent and may arrive
    out of order.
    """

    def keep_latest(versions: DataFrame) -> DataFrame:
        return (
            versions.groupBy("sale_id")
            .agg(
                latest_struct(ENTRY_ORDER, SALE_VALUE_COLUMNS).alias("last"),
                F.max("in_ledger").alias("known"),
            )
            .selectExpr("sale_id", "last.*", "known as in_ledger")
        )

    changes = get_latest_entries(entries).withColumn("in_ledger", lit(False))
    table.merge(changes, ["sale_id"], keep_latest)


def sale_ledger_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the sale batches into the ledger and return each sale with its merge outcome.

    `outcome` is 'kept', 'updated' or 'inserted'. Entries with a null key go to `keyless_entries`.
    """
    warehouse = Warehouse(spark, out_dir)
    entries = read_table(spark, data_dir, "sale_batches")
    table = open_current_sales(warehouse, read_table(spark, data_dir, "sale_ledger"))
    warehouse.table("keyless_entries").replace(
        entries.filter("sale_id is null").distinct()
    )
    upsert_entries(table, entries)
    outcome_expr = "if(entry_id is null, 'kept', if(in_ledger, 'updated', 'inserted'))"
    return table.read().selectExpr(
        "sale_id", *SALE_VALUE_COLUMNS, f"{outcome_expr} as outcome", "entry_id"
    )
