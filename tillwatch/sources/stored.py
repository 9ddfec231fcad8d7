"""Parquet tables with atomic commits.

Spark writes each change to a new directory under the table path. The change is committed by
writing a small version file that lists the table's data directories. If a job fails before that,
the previous version remains current. Concurrent writers are not supported.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_set,
    expr,
    inline,
    lit,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from tillwatch.operators.keys import validate_new_keys
from tillwatch.operators.merging import merge_changes
from tillwatch.sources.files import Folder
from tillwatch.sources.scratch import new_scratch_path, stage

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""
# Small Parquet pages let a lookup skip most of a sorted file.
_SORTED_FILE_OPTIONS = {"parquet.page.row.count.limit": "2048"}


class LoadId(NamedTuple):
    """Idempotency key for a write. Load numbers increase monotonically per source."""

    source: str
    number: int = 0


@dataclass
class _Version:
    number: int = 0
    schema: dict | None = None
    key: str | None = None
    partition: str | None = None
    sort_by: Sequence[str] = ()
    upsert_keys: Sequence[str] = ()
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    highest_key: int | None = None
    # Commit marker of a `together` transaction. Readers use the `fallback` version until it exists.
    mark: str | None = None
    fallback: int = 0


class Table:
    """A versioned Parquet table.

    `key` names a bigint column that must be non-null and unique after every write. `partition` is
    a non-null integer SQL expression with at most a few thousand distinct values, used for
    partition pruning in reads and merges. `sort_by` orders the rows within each file. `upsert_keys`
    tells readers that a later row supersedes earlier ones with the same values in these columns.
    These options apply when the table is created or replaced, and are stored for all later writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: str | None = None,
        partition: str | None = None,
        sort_by: Sequence[str] = (),
        upsert_keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._blank = _Version(
            key=key, partition=partition, sort_by=sort_by, upsert_keys=upsert_keys
        )
        self._versions = Folder(spark, f"{path}/_versions")
        self._marks = Folder(spark, f"{path.rpartition('/')[0]}/_marks")
        self._own_mark: str | None = None
        self._known = _Version()
        self._written: set[str] = set()

    def exists(self) -> bool:
        return self._current().schema is not None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._existing().schema)

    @property
    def upsert_keys(self) -> Sequence[str]:
        return self._existing().upsert_keys

    @property
    def highest_key(self) -> int | None:
        """The highest key written since the table was last replaced."""
        return self._existing().highest_key

    @property
    def loads(self) -> dict[str, int]:
        """The last committed load number for each source."""
        return dict(self._current().loads)

    def has_load(self, load: LoadId | None) -> bool:
        """Return whether this load, or a later one from the same source, has been committed."""
        committed = self._current().loads
        return (
            load is not None
            and load.source in committed
            and load.number <= committed[load.source]
        )

    def folders(self, partitions: Collection[int] | None = None) -> list[str]:
        """Return the Parquet directory paths for the whole table or the given partitions."""
        folders = self._existing().folders
        selected = folders if partitions is None else map(str, partitions)
        return [
            f"{self.path}/{name}"
            for value in selected
            for name in folders.get(value, [])
        ]

    def folder_counts(self) -> dict[int, int]:
        """Return the number of data directories in each partition of a partitioned table."""
        return {
            int(value): len(names) for value, names in self._existing().folders.items()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the current version. Later commits are not visible in the result."""
        return _read_directories(self.spark, self.schema, self.folders(partitions))

    def read_in_order(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the rows of a single write in write order. A plain read orders files by size."""
        df = self.read(partitions)
        if not self.folders(partitions):
            return df
        task_id = regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
        return df.orderBy(task_id, "_metadata.file_name", "_metadata.row_index")

    def create(self, schema: str | StructType) -> None:
        """Create an empty table with this schema, replacing any existing table."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._publish(self._emptied(schema))

    def replace(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Overwrite the table with `df` and reset its load history."""
        self._write(df, self._emptied(df.schema), load)

    def append(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Append rows by column name, cast to the table's types. Missing columns are null."""
        if not self.exists():
            self.replace(df, load)
        elif not self.has_load(load):
            self._write(self._conform(df), self._current(), load)

    def insert(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Insert rows by column position into `columns`, or into all columns by default."""
        self.append(df.toDF(*(columns or self.schema.names)), load)

    def insert_values(
        self,
        rows: Sequence[Sequence[object]],
        columns: Sequence[str] | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Insert a few rows of literals or column expressions in a single write."""
        fields = [self.schema[name] for name in columns or self.schema.names]
        structs = [
            struct(
                *(
                    _to_literal(value).cast(column.dataType).alias(column.name)
                    for value, column in zip(row, fields, strict=True)
                )
            )
            for row in rows
        ]
        single_row_df = self.spark.range(0, 1, numPartitions=1)
        self.append(single_row_df.select(inline(array(structs))), load)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        load: LoadId | None = None,
    ) -> None:
        """Merge `changes` into the table, rewriting only the affected partitions.

        `changes` must be unique on `keys`, which must determine the partition. See `merge_changes`
        for `combine`. Superseded files written by this instance are vacuumed.
        """
        if self.has_load(load):
            return
        current = self._existing()
        changes = stage(self._conform(changes), "changes")
        if current.partition is None:
            target_df = self.read()
            rewritten = list(current.folders)
        else:
            affected = changes.agg(collect_set(expr(current.partition))).first()[0]
            target_df = self.read(affected)
            rewritten = [str(value) for value in affected]
        merged_df = merge_changes(
            target_df, changes, keys, lambda df: self._conform(combine(df))
        )
        self._write(merged_df, current, load, rewritten)
        self.vacuum()

    def compact(
        self,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Rewrite the table or the given partitions with `transform`, keeping the load history."""
        current = self._existing()
        rewritten = list(
            current.folders if partitions is None else map(str, partitions)
        )
        self._write(
            self._conform(transform(self.read(partitions))), current, None, rewritten
        )

    def drop(self) -> None:
        """Drop the table and delete the data files written by this instance."""
        if self.exists():
            self._publish(_Version(self._current().number))
        self.vacuum()

    def unused_folders(self) -> list[str]:
        """Return the names of data directories that the current version does not reference."""
        names = Folder(self.spark, self.path).names()
        active = {name.split("/")[0] for name in self._live_folders()}
        return sorted({name for name in names if name.startswith("data-")} - active)

    def vacuum(self) -> None:
        """Delete unreferenced directories written by this instance, leaving those of other runs."""
        if self._own_mark is None:
            active = self._live_folders()
            for name in (
                self._written - active - {name.split("/")[0] for name in active}
            ):
                Folder(self.spark, self.path).remove(name)
                self._written.discard(name)

    def _live_folders(self) -> set[str]:
        return {name for names in self._current().folders.values() for name in names}

    def _conform(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema)

    def _write(
        self,
        df: DataFrame,
        base: _Version,
        load: LoadId | None,
        rewritten: Collection[str] = (),
    ) -> None:
        """Write `df`, validate its keys, and commit a new version on top of `base`."""
        folders = {
            value: names
            for value, names in base.folders.items()
            if value not in rewritten
        }
        name = self._write_folder(df, base)
        highest_key = base.highest_key
        if base.key is not None:
            retained = [
                f"{self.path}/{folder}"
                for names in folders.values()
                for folder in names
            ]
            new_keys, existing_keys = (
                _read_directories(self.spark, f"`{base.key}` bigint", paths)
                for paths in ([f"{self.path}/{name}"], retained)
            )
            highest_key = validate_new_keys(
                new_keys, existing_keys, base.key, highest_key
            )
        added = (
            {_UNPARTITIONED: name}
            if base.partition is None
            else self._partition_folders(name)
        )
        self._written.update(added.values())
        for value, folder in added.items():
            folders[value] = [*folders.get(value, []), folder]
        loads = base.loads if load is None else {**base.loads, load.source: load.number}
        self._publish(
            replace(base, folders=folders, loads=loads, highest_key=highest_key)
        )

    def _write_folder(self, df: DataFrame, layout: _Version) -> str:
        name = f"data-{uuid.uuid4().hex}"
        partition_by = []
        if layout.partition is not None:
            df = df.withColumn(_PARTITION_COLUMN, expr(layout.partition))
            partition_by = [_PARTITION_COLUMN]
        if layout.sort_by:
            df = df.sortWithinPartitions(*partition_by, *layout.sort_by)
        options = _SORTED_FILE_OPTIONS if layout.sort_by else {}
        df.write.options(**options).parquet(
            f"{self.path}/{name}", partitionBy=partition_by
        )
        self._written.add(name)
        return name

    def _partition_folders(self, name: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        return {
            child.removeprefix(prefix): f"{name}/{child}"
            for child in Folder(self.spark, f"{self.path}/{name}").names()
            if child.startswith(prefix)
        }

    def _emptied(self, schema: StructType) -> _Version:
        return replace(
            self._blank, number=self._current().number, schema=schema.jsonValue()
        )

    def _publish(self, pending: _Version) -> None:
        """Write `pending` as the next version. Its `number` must still be the previous one's."""
        in_same_transaction = (
            self._own_mark is not None and self._known.mark == self._own_mark
        )
        fallback = self._known.fallback if in_same_transaction else pending.number
        with_marker = replace(pending, mark=self._own_mark, fallback=fallback)
        version = replace(with_marker, number=pending.number + 1)
        self._versions.add_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self._known = version

    def _current(self) -> _Version:
        """Return the latest visible version, with `number` set to the highest one used so far."""
        if self._known.number == 0 or self._versions.holds(
            _version_file_name(self._known.number + 1)
        ):
            names = [name for name in self._versions.names() if name.endswith(".json")]
            self._known = self._version(
                int(max(names, default="0").removesuffix(".json"))
            )
        version = self._known
        while version.mark not in (None, self._own_mark) and not self._marks.holds(
            version.mark
        ):
            version = self._version(version.fallback)
        return replace(version, number=self._known.number)

    def _version(self, number: int) -> _Version:
        version_json = (
            self._versions.read_text(_version_file_name(number)) if number else "{}"
        )
        return _Version(**json.loads(version_json))

    def _existing(self) -> _Version:
        if (version := self._current()).schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version


@contextmanager
def together(*tables: Table) -> Iterator[None]:
    """Commit a `with` block's writes to `tables` atomically. The tables must share a warehouse."""
    commit_marker = uuid.uuid4().hex
    try:
        for table in tables:
            table._own_mark = commit_marker
        yield
        tables[0]._marks.add_text(commit_marker, "")
    finally:
        for table in tables:
            table._own_mark = None
    for table in tables:
        table.vacuum()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema`, matching columns by name and filling missing ones with null."""
    input_columns = set(df.columns)
    if extra_columns := input_columns - set(schema.names):
        raise ValueError(f"the table has no columns {sorted(extra_columns)}")
    return df.selectExpr(
        *(
            f"cast({f'`{column.name}`' if column.name in input_columns else 'null'}"
            f" as {column.dataType.simpleString()}) as `{column.name}`"
            for column in schema
        )
    )


def _read_directories(
    spark: SparkSession, schema: str | StructType, paths: Sequence[str]
) -> DataFrame:
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
    return spark.createDataFrame([], schema).limit(0)


def _to_literal(value: object) -> Column:
    """Build a literal. Dates and datetimes become strings to avoid time zone or calendar shifts."""
    return lit(str(value) if isinstance(value, dt.date) else value)


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


class Warehouse:
    """A directory of named tables. Defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            new_scratch_path(spark, "tables") if path is None else str(path).rstrip("/")
        )

    def table(self, name: str, **options) -> Table:
        """Return the named table, which need not exist yet. `options` are passed to `Table`."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name")
        return Table(self.spark, f"{self.path}/{name}", **options)

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        names = sorted(filter(str.isidentifier, Folder(self.spark, self.path).names()))
        return {name: table for name in names if (table := self.table(name)).exists()}
