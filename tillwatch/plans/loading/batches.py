"""Batch appends of sales with primary key enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillwatch.functions.dates import epoch_micros
from tillwatch.operators.claims import find_rejected_owners
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.keys import with_key_presence
from tillwatch.operators.ranges import RangeBounds
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage
from tillwatch.sources.stored import Warehouse


def known_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sale ids across the ledger and all batches."""
    ledger_ids_df = read_table(spark, data_dir, "sale_ledger").select("sale_id")
    incoming_ids_df = (
        read_table(spark, data_dir, "sale_batches").select("sale_id").dropna()
    )
    return ledger_ids_df.union(incoming_ids_df).distinct()


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null and duplicate keys that would make appending all batches to the ledger fail."""
    keys_df = (
        read_table(spark, data_dir, "sale_batches")
        .select("entry_id", "batch_id", "sale_id")
        .distinct()
        .groupBy("sale_id")
        .agg(count("*").alias("batch_rows"), F.min("batch_id").alias("first_batch_id"))
    )
    return (
        with_key_presence(
            keys_df, read_table(spark, data_dir, "sale_ledger"), "sale_id", "in_ledger"
        )
        .filter("sale_id is null or in_ledger or batch_rows > 1")
        .selectExpr(
            "sale_id",
            "bigint(in_ledger) as ledger_rows",
            "batch_rows",
            "first_batch_id",
        )
    )


def _with_batch(entries_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    return lookup_join(
        entries_df,
        batches_df,
        RangeBounds.sample(entries_df, ["entry_id"], ["batch_id"]),
    )


def batch_outcomes(entries_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Determine each batch's outcome as if applied serially, by first arrival and then `batch_id`.

    `entries_df` must contain no duplicate deliveries. `outcome` is the first of these that applies:

    - 'null_key': an entry has a null `sale_id`
    - 'repeated_key': a `sale_id` is duplicated within the batch
    - 'ledger_key': a `sale_id` already exists in the ledger
    - 'batch_key': a `sale_id` already exists in an earlier committed batch
    - 'committed'
    """
    keys_df = entries_df.groupBy("batch_id", "sale_id").agg(
        count("*").alias("uses"), F.min("received_at").alias("received_at")
    )
    violation_sql = """case
        when any(sale_id is null) then 'null_key'
        when max(uses) > 1 then 'repeated_key'
        when any(in_ledger) then 'ledger_key' end"""
    batches_df = stage(
        with_key_presence(keys_df, ledger_df, "sale_id", "in_ledger")
        .groupBy("batch_id")
        .agg(
            F.sum("uses").alias("entry_count"),
            epoch_micros(F.min("received_at")).alias("turn"),
            expr(violation_sql).alias("fault"),
        ),
        "batches",
    )
    claims_df = _with_batch(entries_df, batches_df.filter("fault is null")).selectExpr(
        "turn", "batch_id as owner", "sale_id as key"
    )
    rejected_df = find_rejected_owners(claims_df).selectExpr(
        "owner as batch_id", "'batch_key' as clash"
    )
    return batches_df.join(rejected_df, "batch_id", "left").selectExpr(
        "batch_id", "entry_count", "coalesce(fault, clash, 'committed') as outcome"
    )


def ordered_batch_commit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append batches to the ledger in order, each all-or-nothing, and return their outcomes.

    Overwrites `committed_sales` with the ledger plus the committed batches, `refused_entries` with
    the entries of rejected batches, and `batch_outcomes` with the outcome of each batch.
    """
    warehouse = Warehouse(spark, out_dir)
    ledger_df = read_table(spark, data_dir, "sale_ledger")
    entries_df = stage(
        read_table(spark, data_dir, "sale_batches").distinct(), "entries"
    )
    outcomes_table = warehouse.table("batch_outcomes")
    outcomes_table.replace(batch_outcomes(entries_df, ledger_df))

    entry_outcomes_df = _with_batch(
        entries_df, outcomes_table.read().drop("entry_count")
    )
    committed_df = entry_outcomes_df.filter("outcome = 'committed'").select(
        *ledger_df.columns
    )
    warehouse.table("committed_sales", key="sale_id").replace(
        ledger_df.unionByName(committed_df)
    )
    warehouse.table("refused_entries").replace(
        entry_outcomes_df.filter("outcome != 'committed'")
    )
    return outcomes_table.read()
