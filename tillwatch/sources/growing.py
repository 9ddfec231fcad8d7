"""Append and upsert tables that keep small incremental loads cheap at any table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod, shiftright

from tillwatch.operators.keys import build_id_masks, merge_masks, with_presence_in_masks
from tillwatch.operators.top import get_latest_per_key
from tillwatch.sources.scratch import persisted
from tillwatch.sources.stored import LoadId, Table, Warehouse

BATCH_NUMBER = "batch_number"
COMPACTION_THRESHOLD = 32

_PARTITION_BITS = 22
_PARTITIONS = 1024
_CELL_BITS = 10
_CELLS = 16_381
_MAX_INTERVALS = 64


def id_range_partitioning(column: str) -> dict[str, object]:
    """Return the `Table` options to range-partition and sort by a bigint column."""
    return {"partition": _id_partition_expr(column), "sort_by": [column]}


def build_id_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate that covers the ids in `keys_df` and lets Parquet skip most other pages.

    Ids are merged into at most `_MAX_INTERVALS` intervals by closing the narrowest gaps.
    """
    bucket = pmod(shiftright(column, _CELL_BITS), lit(_CELLS))
    bucket_bounds = keys_df.groupBy(bucket).agg(F.min(column), F.max(column)).toArrow()
    lows, highs = (sorted(bounds.to_pylist()) for bounds in bucket_bounds.columns[1:])
    gaps = [(high, low) for high, low in zip(highs, lows[1:]) if low - high > 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_INTERVALS - 1]
    bounds = sorted(
        [*lows[:1], *(bound for gap in widest_gaps for bound in gap), *highs[-1:]]
    )
    intervals = zip(bounds[::2], bounds[1::2])
    conditions = (
        f"`{column}` >= {low}L and `{column}` <= {high}L" for low, high in intervals
    )
    return expr(" or ".join(conditions) or "false")


class AppendTable:
    """An append-only table. If `by` is set, it must be created with `id_range_partitioning(by)`.

    Each partition is compacted independently once it exceeds `COMPACTION_THRESHOLD` appends.
    """

    def __init__(self, table: Table, by: str | None = None):
        self.table = table
        self._by = by

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append `df`, unless `load_id` has already been committed."""
        # Readers have had the interval between loads to finish with files replaced by compaction.
        self.table.vacuum()
        self.table.append(self._gathered(df), load_id)
        if self._by is None:
            if len(self.table.folders()) > COMPACTION_THRESHOLD:
                self.table.compact(self._condensed)
        elif to_compact := [
            partition
            for partition, n in self.table.folder_counts().items()
            if n > COMPACTION_THRESHOLD
        ]:
            self.table.compact(
                lambda df: self._gathered(self._condensed(df)), to_compact
            )

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows with ids in `keys_df`, pruning by id range where possible."""
        if self._by is None or not self.table.folders():
            return self.table.read()
        return self.table.read(self.partitions_of(keys_df)).filter(
            build_id_range_filter(keys_df, self._by)
        )

    def partitions_of(self, df: DataFrame) -> Sequence[int]:
        """Return the partitions that the ids in `df` belong to."""
        return df.agg(collect_set(expr(_id_partition_expr(self._by)))).first()[0]

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` to write one file per small partition and several per large one."""
        if self._by is None:
            return df
        with_partition = df.withColumn("_part", expr(_id_partition_expr(self._by)))
        return with_partition.hint("rebalance", "_part").drop("_part")

    def _condensed(self, df: DataFrame) -> DataFrame:
        return df


class UpsertTable(AppendTable):
    """A merge-on-read table where each key's current row has the highest `batch_number`.

    An upsert only appends the changed rows. Superseded rows are filtered out on read and removed
    by compaction.
    """

    def upsert(self, df: DataFrame, load_id: LoadId) -> None:
        """Upsert `df` (at most one row per key), unless `load_id` has already been committed."""
        self.append(df.withColumn(BATCH_NUMBER, lit(load_id.number)), load_id)

    def accumulate(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], load_id: LoadId
    ) -> None:
        """Apply `combine` to `df` and the existing rows with the same keys, and upsert the result."""
        if not self.table.folders():
            self.upsert(combine(df), load_id)
            return
        with persisted(combine(df)) as changes:
            self.upsert(combine(self.read(changes).unionByName(changes)), load_id)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to `keys_df` on the key columns it has."""
        if keys_df is None:
            df = self.table.read()
        else:
            join_keys = [
                key for key in self.table.upsert_keys if key in keys_df.columns
            ]
            df = self.near(keys_df).join(keys_df, join_keys, "semi")
        is_first_batch = not any(self.table.loads.values())
        return (df if is_first_batch else self._condensed(df)).drop(BATCH_NUMBER)

    def _condensed(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.table.upsert_keys, [BATCH_NUMBER])


def read_current_rows(table: Table) -> DataFrame:
    """Read any stored table, excluding rows superseded by an upsert."""
    return UpsertTable(table).read() if table.upsert_keys else table.read()


class SeenIds(AppendTable):
    """The set of all loaded ids, stored as bitmasks.

    Without a watermark, `dropDuplicates` would keep one state entry per row indefinitely. Here,
    sequentially assigned ids take about one bit each and can still arrive out of order.
    """

    def __init__(self, table: Table, key: str):
        super().__init__(table, "first_id")
        self._key = key

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ids have not been added yet. Duplicates within `df` are kept."""
        if not self.table.exists() or not self.table.folders():
            return df
        with persisted(build_id_masks(df, self._key)) as incoming_masks:
            seen_masks = merge_masks(self.near(incoming_masks))
        flagged = with_presence_in_masks(df, seen_masks, self._key, "_seen")
        return flagged.filter("not _seen").drop("_seen")

    def add(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Mark the ids in `df` as seen."""
        self.append(build_id_masks(df, self._key), load_id)

    def _condensed(self, df: DataFrame) -> DataFrame:
        return merge_masks(df)


def open_seen_ids(warehouse: Warehouse, name: str, key: str) -> SeenIds:
    """Open the table `name` to track seen ids of the `key` column. It need not exist yet."""
    return SeenIds(warehouse.table(name, **id_range_partitioning("first_id")), key)


def _id_partition_expr(column: str) -> str:
    return f"pmod(shiftright(`{column}`, {_PARTITION_BITS}), {_PARTITIONS})"
