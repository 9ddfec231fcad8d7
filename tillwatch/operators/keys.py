"""Set operations on bigint keys.

Generated ids are dense, so these operators pack each block of 64 consecutive ids into one bitmask
before shuffling. Sparse ids give the same results, but without the reduction in shuffle size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftleft,
    shiftright,
)

from tillwatch.operators.ordered import with_previous
from tillwatch.operators.ranges import RangeBounds
from tillwatch.sources.scratch import stage

MASKS_SCHEMA = "first_id bigint, id_mask bigint"

_BLOCK_BITS = 6
_BIT_INDEX_MASK = 2**_BLOCK_BITS - 1


class KeyViolationError(ValueError):
    """Raised when a write would leave a table with a null or duplicate key."""


def first_id(key: str) -> Column:
    """Return the first id of the block that contains the key."""
    return col(key).bitwiseAND(~_BIT_INDEX_MASK)


def _key_bitmask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(`{key}` & {_BIT_INDEX_MASK}))")


def build_id_masks(df: DataFrame, key: str) -> DataFrame:
    """Return one row per block, with its `first_id` and an `id_mask` of the keys in `df`."""
    return merge_masks(
        df.select(first_id(key).alias("first_id"), _key_bitmask(key).alias("id_mask"))
    )


def merge_masks(masks: DataFrame) -> DataFrame:
    """Combine each block's masks with a bitwise OR.

    The result is grouped by block number but keyed by `first_id`. A join on it therefore gets a
    separate shuffle, which AQE needs in order to split a hot key on the other side.
    """
    return (
        masks.groupBy(shiftright("first_id", _BLOCK_BITS).alias("block"))
        .agg(bit_or("id_mask").alias("id_mask"))
        .select(shiftleft("block", _BLOCK_BITS).alias("first_id"), "id_mask")
    )


def with_presence_in_masks(
    df: DataFrame, masks: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Flag whether each row's key is in `masks` (one row per block). Null keys never match."""
    joined = df.join(masks, first_id(key) == col("first_id"), "left")
    is_present = coalesce(col("id_mask").bitwiseAND(_key_bitmask(key)) != 0, lit(False))
    return joined.select(*df.columns, is_present.alias(output_col))


def with_key_presence(
    df: DataFrame, existing_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Flag whether each row's key occurs in `existing_df`."""
    return with_presence_in_masks(df, build_id_masks(existing_df, key), key, output_col)


def validate_new_keys(
    new_df: DataFrame, existing_df: DataFrame, key: str, max_existing_key: int | None
) -> int | None:
    """Validate the keys of `new_df` and return the maximum key across new and existing rows.

    Raises `KeyViolationError` if a new key is null, duplicated or already in `existing_df`.
    Existing keys are read only within the range of the new keys.
    """
    block_stats = new_df.groupBy(first_id(key)).agg(
        (count("*") - count(key)).alias("nulls"),
        (count(key) - bit_count(bit_or(_key_bitmask(key)))).alias("repeats"),
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
    )
    null_count, duplicate_count, min_key, max_key = block_stats.agg(
        F.sum("nulls"), F.sum("repeats"), F.min("lowest"), F.max("highest")
    ).first()
    if null_count:
        raise KeyViolationError(f"{key} is null in {null_count} of the new rows")
    if duplicate_count:
        raise KeyViolationError(
            f"{key} is repeated in {duplicate_count} of the new rows"
        )
    if max_key is None or max_existing_key is None:
        return max_existing_key if max_key is None else max_key
    if min_key <= max_existing_key:
        overlapping = existing_df.filter(col(key).between(min_key, max_key))
        flagged = with_key_presence(new_df.select(key), overlapping, key, "taken")
        conflicting_key = flagged.filter("taken").agg(F.min(key)).first()[0]
        if conflicting_key is not None:
            raise KeyViolationError(f"{key} {conflicting_key} is already stored")
    return max(max_key, max_existing_key)


def find_id_gaps(df: DataFrame, key: str) -> DataFrame:
    """Return `gap_start` and `gap_end` for each run of missing ids between the minimum and maximum.

    Only the ids that start or end a run of consecutive ids within their block are sorted.
    """
    ids = df.select(col(key).alias("id")).dropna()
    positions = (
        f"if(id_mask = -1, array(0, {_BIT_INDEX_MASK}), sequence(0, {_BIT_INDEX_MASK}))"
    )
    boundaries = (
        build_id_masks(ids, "id")
        .selectExpr("*", f"explode({positions}) as position")
        .selectExpr(
            "first_id + position as id",
            "getbit(id_mask & ~shiftleft(id_mask, 1), position) = 1 as begins",
            "getbit(id_mask & ~shiftrightunsigned(id_mask, 1), position) = 1 as ends",
        )
        .filter("begins or ends")
    )
    boundaries = stage(boundaries, "id-runs")
    return (
        with_previous(
            boundaries, RangeBounds.sample(boundaries, ["id"]), ["id"], "previous"
        )
        .filter("begins and previous.id + 1 < id")
        .selectExpr("previous.id + 1 as gap_start", "id - 1 as gap_end")
    )
