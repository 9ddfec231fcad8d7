"""Broadcast and skew-aware joins for cases where the optimizer's size estimates fall short."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwatch.operators.ranges import RangeBounds
from tillwatch.session import get_parallelism

MAX_BROADCAST_KEYS = 2_000_000
MATCHES_PER_CHUNK = 250_000

_HOT_KEYS_PER_TASK = 4


def fits_broadcast(keys_df: DataFrame) -> bool:
    """Count `keys_df` to check whether it can be broadcast. Assumes only a few numeric columns.

    AQE detects this too, but only after it has started shuffling the large side.
    """
    return keys_df.count() <= MAX_BROADCAST_KEYS


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, *keys: str, count: int | None = None
) -> DataFrame:
    """Drop unmatched rows at scan time with a broadcast semi join, ahead of a join with `keys_df`.

    If there are too many keys to broadcast, returns `df` unchanged and leaves the filtering to the
    later join. Pass `count` if the row count of `keys_df` is already known.
    """
    keys_df = keys_df.select(*keys)
    can_broadcast = (
        fits_broadcast(keys_df) if count is None else count <= MAX_BROADCAST_KEYS
    )
    return df.join(broadcast(keys_df), list(keys), "semi") if can_broadcast else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, ranges: RangeBounds, how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` on `ranges.keys` to a `lookup` table with one row per key.

    Rows of the hot keys in `ranges` are salted by a hash of its order columns. Only those keys'
    lookup rows are replicated, about once per range.
    """
    if not ranges.cuts:
        return df.join(lookup, list(ranges.keys), how)
    return join_with_salt(df, lookup, ranges, how)


def join_with_salt(
    df: DataFrame, lookup: DataFrame, ranges: RangeBounds, how: str
) -> DataFrame:
    """Join like `lookup_join`, but use the salted plan even when there are no hot keys."""
    keys = list(ranges.keys)
    salts = explode_outer(sequence(lit(0), ranges.range_count - 1))
    replicated = _align_key_types(df, lookup, keys).withColumn("_salt", salts)
    return (
        df.withColumn("_salt", ranges.salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    matches_per_piece: int = MATCHES_PER_CHUNK,
) -> DataFrame:
    """Perform an inner equi-join that balances *output* rows across tasks.

    AQE only measures a join's input, so it misses a hot key whose few thousand rows per side
    produce millions of matches. Here a hot key's larger side is split into chunks, each for a
    different task, and its smaller side is replicated to each. Only the hottest keys are split, a
    few per task, which bounds the broadcast size; any other key has less than one task's share of
    the output and is joined without splitting.
    """
    num_tasks = get_parallelism(left.sparkSession)
    on_left = col("on_left")
    tagged_keys = left.select(key, lit(True).alias("on_left")).union(
        right.select(key, lit(False))
    )
    hot_keys = (
        tagged_keys.groupBy(key)
        .agg(count_if(on_left).alias("lefts"), count_if(~on_left).alias("rights"))
        .withColumn("load", col("lefts") / matches_per_piece * col("rights"))
        .filter("load > 1")
        .orderBy(desc("load"), key)
        .limit(_HOT_KEYS_PER_TASK * num_tasks)
        .selectExpr(
            key,
            f"ceil(least(load, {num_tasks})) as _pieces",
            "lefts >= rights as _deal_left",
        )
    )

    def salt_and_repartition(df: DataFrame, should_split: Column) -> DataFrame:
        num_chunks = coalesce("_pieces", lit(1))
        row_salt = array(pmod(xxhash64(*df.columns), num_chunks))
        salts = when(should_split, row_salt).otherwise(sequence(lit(0), num_chunks - 1))
        partition_id = pmod(F.hash(key) + col("_piece"), lit(num_tasks)).cast("int")
        return (
            df.join(broadcast(hot_keys), key, "left")
            .withColumn("_piece", explode(salts))
            .select(*df.columns, partition_id.alias("_task"))
            .repartitionById(num_tasks, "_task")
        )

    split_left = col("_deal_left")
    right = _align_key_types(left, right, [key])
    joined = salt_and_repartition(left, split_left).join(
        salt_and_repartition(right, ~split_left), [key, "_task"]
    )
    return joined.drop("_task")


def _align_key_types(
    reference: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys of `df` to their types in `reference`, since hashes depend on the type."""
    return df.withColumns(
        {key: col(key).cast(reference.schema[key].dataType) for key in keys}
    )
