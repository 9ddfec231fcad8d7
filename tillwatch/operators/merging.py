"""Merge changes into existing rows by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from tillwatch.operators.joins import fits_broadcast
from tillwatch.sources.scratch import stage


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `changes` to `target`. Both must have the same columns and at most one row per key.

    `combine` receives a union of rows from both, groups them by `keys`, and returns those to keep.
    If the changed keys fit in a broadcast, unaffected target rows bypass it and aren't shuffled.
    The rest are range-partitioned by key once, which serves both the grouping and the file layout.
    """

    def apply_changes(df: DataFrame) -> DataFrame:
        return combine(df.unionByName(changes).repartitionByRange(*keys))

    changed_keys = changes.select(struct(*keys).alias("_changed"))
    if not fits_broadcast(changed_keys):
        return apply_changes(target)
    affected, unaffected = (
        target.join(broadcast(changed_keys), struct(*keys) == col("_changed"), how)
        for how in ("left_semi", "left_anti")
    )
    # Range partitioning evaluates its input again to sample it, so stage it to avoid a full rescan.
    return unaffected.unionByName(apply_changes(stage(affected, "affected-rows")))
