"""Range partitioning of ordered rows into ranges of roughly equal size.

A plain window processes an entire group in one task. The ordered operators instead evaluate it per
range and carry a small summary from each range to the next. Boundaries are sampled once and then
fixed, so range assignment depends only on a row's values. Task retries are therefore deterministic,
and a poor sample can cause skew but never an incorrect result.
"""

from __future__ import annotations

import functools
import operator
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    from_json,
    get,
    lag,
    lit,
    pmod,
    posexplode_outer,
    rand,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillwatch.session import get_parallelism
from tillwatch.sources.scratch import persisted

RANGE_COLUMN = "_range"

MAX_RANGES = 32_768
MIN_ROWS_SETTING = "spark.tillwatch.minRowsPerRange"

_DEFAULT_MIN_ROWS = "40000"
_RANGES_PER_TASK = 16
_SAMPLES_PER_RANGE = 20
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RangeBounds:
    """Range boundaries within each group of `keys`, sorted by `order` ascending, nulls first.

    Only groups too large for one range are split. The number of boundaries is capped at roughly
    `MAX_RANGES` regardless of data size, which bounds every per-range summary of the split groups.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    point_type: StructType
    cuts: tuple[str, ...]
    cuts_per_group: Mapping[int, int]

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        keys: Sequence[str] = (),
        min_rows: int | None = None,
    ) -> RangeBounds:
        """Compute boundaries for `df`, or any similarly distributed data, in a single pass.

        Targets several ranges per task, but groups much smaller than `min_rows` are not split. This
        determines the sampling fraction without counting the input. An oversized sample is
        downsampled on the executors.
        """
        spark = df.sparkSession
        points_df = df.select(*keys, *order_by)
        conf_min_rows = int(spark.conf.get(MIN_ROWS_SETTING, _DEFAULT_MIN_ROWS))
        fraction = min(
            _SAMPLES_PER_RANGE / min(conf_min_rows, min_rows or conf_min_rows), 1.0
        )
        num_tasks, boundaries = get_parallelism(spark), []
        with persisted(points_df.sample(fraction=fraction, seed=0)) as sample_df:
            sample_size = sample_df.count()
            target_size = (
                min(_RANGES_PER_TASK * num_tasks, MAX_RANGES) * _SAMPLES_PER_RANGE
            )
            # Without keys, ranges are the only source of parallelism, so every task should get one.
            step = (
                _SAMPLES_PER_RANGE
                if keys
                else min(max(sample_size // num_tasks, 2), _SAMPLES_PER_RANGE)
            )
            if sample_size >= step:
                downsampled_df = sample_df.sample(
                    fraction=min(target_size / sample_size, 1.0), seed=1 << 32
                )
                boundaries = _select_boundaries(downsampled_df, keys, order_by, step)
        return cls(
            tuple(keys),
            tuple(order_by),
            points_df.schema,
            cuts=tuple(row.point for row in boundaries),
            cuts_per_group=Counter(row.group_hash for row in boundaries),
        )

    @property
    def is_cut(self) -> Column:
        """Whether a row's group may span multiple ranges."""
        return self._in_groups(self.cuts_per_group)

    @property
    def range_count(self) -> Column:
        """The number of ranges in a row's group, rounded up to a power of two."""
        groups_by_count = defaultdict(list)
        for group_hash, num_boundaries in self.cuts_per_group.items():
            groups_by_count[2 ** num_boundaries.bit_length()].append(group_hash)
        count_exprs = (
            when(self._in_groups(hashes), n) for n, hashes in groups_by_count.items()
        )
        return coalesce(*count_exprs, lit(1))

    @property
    def salt(self) -> Column:
        """A salt in [0, `range_count`) that spreads a group's rows when order doesn't matter."""
        return pmod(F.hash(*self.order), self.range_count)

    @property
    def has_common_point(self) -> bool:
        """Whether a boundary repeats, meaning rows with equal key and order values fill a range."""
        return len(set(self.cuts)) < len(self.cuts)

    @property
    def within(self) -> WindowSpec:
        """An ordered window over the rows in one range of a group."""
        return Window.partitionBy(*self.keys, RANGE_COLUMN).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """An ordered window over a group's per-range summaries."""
        return Window.partitionBy(*self.keys).orderBy(RANGE_COLUMN)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `RANGE_COLUMN`: the number of boundaries at or before the row, 0 in unsplit groups.

        Uses a binary search with one projection per level, which stays within codegen. If `df`
        already has the column, it is returned unchanged.
        """
        if RANGE_COLUMN in df.columns:
            return df
        node = col(RANGE_COLUMN)
        search_df = df.withColumns(
            {RANGE_COLUMN: when(self.is_cut, 0), "_point": self._point()}
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = self._array(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            branch_bit = when(get(pivots, node) <= col("_point"), 1).otherwise(0)
            search_df = search_df.withColumn(RANGE_COLUMN, 2 * node + branch_bit)
        return search_df.select(*df.columns, coalesce(node, lit(0)).alias(RANGE_COLUMN))

    def assign_dropping_copies(self, df: DataFrame) -> DataFrame:
        """Assign ranges and deduplicate on `keys` and `order`. Order columns must be non-null.

        Duplicates are adjacent within a range, so deduplication reuses the shuffle the window
        already needs. A separate deduplication shuffle runs first only if one row has enough
        duplicates to fill a range.
        """
        ranged_df = self.assign(df)
        if self.has_common_point:
            return ranged_df.dropDuplicates([*self.keys, RANGE_COLUMN, *self.order])
        matches_previous = (
            lag(name).over(self.within) == col(name) for name in self.order
        )
        flagged_df = ranged_df.withColumn(
            "_is_copy", functools.reduce(operator.and_, matches_previous)
        )
        return flagged_df.filter("_is_copy is not true").drop("_is_copy")

    def assign_parting_ties(self, df: DataFrame) -> DataFrame:
        """Assign ranges when the first order column may be heavily skewed.

        A very frequent value always appears in a boundary and may span many ranges. Each range r
        is split in three: 3r for the lower boundary's value, 3r + 2 for the upper boundary's value,
        and 3r + 1 for the values in between, which occur in no other range.
        """
        range_id = col(RANGE_COLUMN)
        value_col = self.order[0]

        def matches_boundary(index: Column) -> Column:
            boundary = get(self._array(self.cuts), index)
            return boundary.isNotNull() & boundary[value_col].eqNullSafe(col(value_col))

        offset = (
            when(matches_boundary(range_id - 1), 0)
            .when(matches_boundary(range_id), 2)
            .otherwise(1)
        )
        return self.assign(df).withColumn(RANGE_COLUMN, 3 * range_id + offset)

    def _in_groups(self, group_hashes: Iterable[int]) -> Column:
        in_list = ", ".join(f"{group_hash}L" for group_hash in group_hashes)
        return expr(f"{_group_hash(self.keys)} in ({in_list})" if in_list else "false")

    def _point(self) -> Column:
        return struct(*self.keys, *self.order)

    def _array(self, boundaries: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries)}]"), ArrayType(self.point_type), _JSON_OPTIONS
        )


@dataclass(frozen=True)
class KeyCounts:
    """A table's row count and, per key column, the number of boundaries each large group needs."""

    rows: int
    cuts_per_group: Mapping[str, Mapping[int, int]]

    @classmethod
    def sample(cls, df: DataFrame, keys: Sequence[str], min_rows: int) -> KeyCounts:
        """Compute the exact row count and sampled group sizes for each of `keys` in one query.

        Groups get as many ranges as with `RangeBounds.sample`, but no sample is cached or sorted.
        """
        spark = df.sparkSession
        conf_min_rows = int(spark.conf.get(MIN_ROWS_SETTING, _DEFAULT_MIN_ROWS))
        fraction = min(_SAMPLES_PER_RANGE / min(conf_min_rows, min_rows), 1.0)
        num_ranges = min(_RANGES_PER_TASK * get_parallelism(spark), MAX_RANGES)
        # Every row counts once under a null hash; sampled rows also count under their key hashes.
        hashes = array(lit(None), *(expr(_group_hash([key])) for key in keys))
        group_counts = (
            df.select(when(rand(0) < fraction, hashes).alias("hashes"))
            .select(posexplode_outer("hashes").alias("place", "hash"))
            .groupBy(coalesce("place", lit(0)).alias("place"), "hash")
            .agg(count("*").alias("size"))
            .filter(f"place = 0 or size >= {_SAMPLES_PER_RANGE}")
            .coalesce(spark.sparkContext.defaultParallelism)
            .orderBy(desc("size"), "place", "hash")
            .take(1 + num_ranges * len(keys))
        )
        total_rows = group_counts[0].size if group_counts else 0
        step = max(_SAMPLES_PER_RANGE, int(total_rows * fraction / num_ranges))
        boundary_counts = {key: {} for key in keys}
        for key_position, group_hash, size in group_counts[1:]:
            if size >= step:
                boundary_counts[keys[key_position - 1]][group_hash] = size // step
        return cls(total_rows, boundary_counts)

    def salting(self, key: str, salt_by: str) -> RangeBounds:
        """Return a `RangeBounds` without boundaries, used only to salt the groups of `key`."""
        return RangeBounds(
            (key,), (salt_by,), StructType(), (), self.cuts_per_group[key]
        )


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64(0{''.join(f', `{key}`' for key in keys)})"


def _select_boundaries(
    sample_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], step: int
) -> list[Row]:
    """Collect every `step`-th sampled point of each group as JSON, in ascending order.

    `MAX_RANGES` bounds the sample regardless of table size, so a single task can sort it.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        sample_df.repartition(1)
        .withColumn("_place", row_number)
        .filter(col("_place") % step == 0)
        .sortWithinPartitions(*keys, *order_by)
        .select(
            expr(_group_hash(keys)).alias("group_hash"),
            to_json(struct(*keys, *order_by), _JSON_OPTIONS).alias("point"),
        )
        .collect()
    )


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
