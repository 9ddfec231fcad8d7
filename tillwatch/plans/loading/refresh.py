"""Refresh daily totals incrementally by applying deltas instead of recomputing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tillwatch.functions.dates import TimestampLike
from tillwatch.functions.money import sum_amounts
from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.operators.periods import split_by_time
from tillwatch.plans.loading.upsert import get_latest_entries
from tillwatch.sources.inputs import read_table
from tillwatch.sources.stored import LoadId, Warehouse

_SOURCE = "corrections"
_MEASURES = ("sale_count", "total_count", "freight_count", "total", "freight")


class DailyTotals:
    """Materialized daily totals of `ledger` with all corrections applied.

    Each load first appends the new and previous version of each sale to `sale_corrections`. That
    write is the commit point: `corrected_totals` is updated from it, on the next run if necessary.
    `ledger` must not change between runs.
    """

    def __init__(self, warehouse: Warehouse, ledger: DataFrame):
        self._ledger = ledger
        self._corrections = warehouse.table("sale_corrections")
        self._totals = warehouse.table(
            "corrected_totals", partition="ifnull(year(sale_date), 0)"
        )
        if not self._totals.exists():
            self._totals.replace(
                _aggregate_signed_totals(ledger.withColumn("sign", lit(1)))
            )
        if self._corrections.exists():
            self._catch_up()

    def apply(self, entries: DataFrame) -> None:
        """Apply a batch of entries, ignoring any not newer than their sale's current version."""
        load_number = self._corrections.loads.get(_SOURCE, 0) + 1
        corrections = self._effective(entries).withColumn(
            "load_number", lit(load_number)
        )
        self._corrections.append(corrections, LoadId(_SOURCE, load_number))
        self._catch_up()

    def read(self) -> DataFrame:
        """Return sale count, total and freight per day. A sum is null if all its inputs are null."""
        return self._totals.read().selectExpr(
            "sale_date",
            "sale_count",
            "if(total_count > 0, total, null) as total",
            "if(freight_count > 0, freight, null) as freight",
        )

    def _effective(self, entries: DataFrame) -> DataFrame:
        """Return each sale's latest entry, unless stale, with the previous values in `replaced`."""
        values_expr = "struct(sale_date, total, freight)"
        original = self._ledger.selectExpr("sale_id", f"{values_expr} as replaced")
        original = prefilter_by_keys(original, entries, "sale_id")
        latest_entries = get_latest_entries(entries).join(original, "sale_id", "left")
        if not self._corrections.exists():
            return latest_entries
        prior_corrections = prefilter_by_keys(
            self._corrections.read(), entries, "sale_id"
        )
        current_versions = get_latest_entries(prior_corrections).selectExpr(
            "sale_id",
            f"{values_expr} as corrected",
            "struct(received_at, entry_id) as corrected_by",
        )
        return (
            latest_entries.join(current_versions, "sale_id", "left")
            .filter(
                "corrected_by is null or struct(received_at, entry_id) > corrected_by"
            )
            .withColumn("replaced", coalesce("corrected", "replaced"))
            .select(*latest_entries.columns)
        )

    def _catch_up(self) -> None:
        """Merge the latest load of corrections into the totals if it hasn't been applied yet."""
        load_id = LoadId(_SOURCE, self._corrections.loads[_SOURCE])
        if self._totals.has_load(load_id):
            return
        corrections = self._corrections.read().filter(
            col("load_number") == load_id.number
        )
        added = corrections.selectExpr("sale_date", "total", "freight", "1 as sign")
        retracted = corrections.filter("replaced is not null").selectExpr(
            "replaced.*", "-1 as sign"
        )
        self._totals.merge(
            _aggregate_signed_totals(added.unionByName(retracted)),
            ["sale_date"],
            _merge_daily_totals,
            load_id,
        )


def _aggregate_signed_totals(sales: DataFrame) -> DataFrame:
    """Aggregate daily measures over added (`sign` 1) and retracted (`sign` -1) sales."""
    amount_columns = ("total", "freight")
    return sales.groupBy("sale_date").agg(
        F.sum("sign").alias("sale_count"),
        *(
            expr(f"sum(if({name} is null, 0, sign)) as {name}_count")
            for name in amount_columns
        ),
        *(
            sum_amounts(expr(f"if(sign > 0, {name}, -{name})")).alias(name)
            for name in amount_columns
        ),
    )


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    totals = days.groupBy("sale_date").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    return totals.filter("sale_count > 0")


def daily_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[TimestampLike] = ("2023-12-01",),
) -> DataFrame:
    """Incrementally update stored daily totals from batches of late-arriving and corrected sales.

    A correction may move a sale to another day. Days with no remaining sales are removed.
    """
    totals = DailyTotals(
        Warehouse(spark, out_dir), read_table(spark, data_dir, "sale_ledger")
    )
    for batch in split_by_time(
        read_table(spark, data_dir, "sale_batches"), "received_at", cuts
    ):
        totals.apply(batch)
    return totals.read()
