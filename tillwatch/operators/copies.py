"""Deduplication of rows that were delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.operators.ranges import RangeBounds


def deduplicate_within_groups(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return one row per `id_col`, partitioned for a downstream aggregation by `keys`.

    Rows with the same id must be exact duplicates.

    A plain `distinct` spreads every group across partitions. With many tasks, partial aggregation
    then has little to combine, and the second shuffle is nearly as large as the first. Here each
    group stays in one partition unless its key is hot, so about one row per group is reshuffled.

    Falls back to `distinct` if one row is heavily duplicated, since that deduplicates map-side.
    """
    ranges = RangeBounds.sample(df, [id_col], keys)
    if ranges.has_common_point:
        return df.distinct()
    salted = df.withColumn("_salt", ranges.salt).repartition(*keys, "_salt")
    return salted.distinct().drop("_salt")
