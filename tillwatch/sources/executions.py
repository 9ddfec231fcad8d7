"""Statement keys, ordering and deduplication for the execution log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillwatch.functions.dates import epoch_micros
from tillwatch.operators.copies import deduplicate_within_groups

STATEMENT_KEY = ("sql_handle", "start_offset", "end_offset")
RUN_ORDER = ("ts", "exec_id")


def run_sort_key() -> Column:
    """Encode `RUN_ORDER` as a fixed-width number, which unlike a struct allows hash aggregation."""
    return epoch_micros("ts").cast("decimal(18,0)") * expr(f"{2**64}BD") + col(
        "exec_id"
    )


def executions(log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the log to one row per execution, with `exec_id` and the given columns.

    Rows that share an `exec_id` are exact duplicates, so only the required columns are
    shuffled, and duplicates within a task are removed before the shuffle.
    """
    return log.select(*dict.fromkeys(("exec_id", *columns))).distinct()


def executions_by(log: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Deduplicate like `executions`, also selecting `keys` for a downstream aggregation on them."""
    return deduplicate_within_groups(
        log.select("exec_id", *keys, *columns), keys, "exec_id"
    )
