import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import explode, lit

from tests.conftest import SimulatedJobFailure
from tests.support import values
from tillwatch.operators.keys import KeyViolationError
from tillwatch.sources.files import Folder
from tillwatch.sources.scratch import scratch_scope, get_scratch_root, stage
from tillwatch.sources.space import get_storage_stats
from tillwatch.sources.stored import LoadId, Warehouse, together


@pytest.fixture
def warehouse(spark, out_dir):
    return Warehouse(spark, out_dir)


def ids(spark, *row_ids):
    return spark.range(1).select(
        explode(lit(list(row_ids)).cast("array<bigint>")).alias("id")
    )


def read_stored_ids(table):
    return [row_id for (row_id,) in values(table.read(), "id")]


def test_replace_and_append_are_visible_to_later_runs(spark, warehouse):
    reader = warehouse.table("t")
    writer = warehouse.table("t")
    writer.replace(ids(spark, 1, 2))
    snapshot_df = reader.read()
    writer.replace(ids(spark, 3))
    writer.append(ids(spark, 4))
    assert read_stored_ids(reader) == read_stored_ids(warehouse.table("t")) == [3, 4]
    assert values(snapshot_df) == [(1,), (2,)]


def test_read_in_order_preserves_write_order_regardless_of_file_size(spark, warehouse):
    table = warehouse.table("t")
    skewed_df = spark.range(0, 4000, numPartitions=4).filter("id % 1000 <= id div 4")
    table.replace(skewed_df)
    assert (
        table.read_in_order().collect() == skewed_df.collect() != table.read().collect()
    )


def test_append_is_idempotent_per_load_id(spark, warehouse):
    for load_id in (
        LoadId("a", 0),
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("a", 0),
        LoadId("b", 0),
    ):
        warehouse.table("t").append(ids(spark, load_id.number), load_id)
    assert read_stored_ids(warehouse.table("t")) == [0, 0, 1]


def test_insert_casts_by_position_or_column_list(spark, warehouse):
    table = warehouse.table("t")
    table.create("id bigint, day date, amount decimal(12,2)")
    assert table.read().count() == 0
    table.insert(spark.sql("select 1, timestamp_ntz '2023-01-02 23:59:59', 1.005D"))
    table.insert(spark.sql("select 7, 2"), ["amount", "id"])
    table.insert_values([(3, "2023-05-06", lit(2) * 3), (4, None, 0.5)])
    assert values(table.read()) == [
        (1, "2023-01-02", "1.01"),
        (2, None, "7.00"),
        (3, "2023-05-06", "6.00"),
        (4, None, "0.50"),
    ]
    with pytest.raises(ValueError, match="no columns"):
        table.append(spark.sql("select 1 as other"))


def test_insert_preserves_dates_and_timestamps(warehouse):
    table = warehouse.table("t")
    table.create("day date, moment timestamp_ntz")
    table.insert_values([(dt.date(1582, 10, 10), dt.datetime(2023, 3, 12, 2, 30))])
    assert values(table.read()) == [("1582-10-10", "2023-03-12 02:30:00")]


@pytest.mark.parametrize(
    ("new", "message"),
    [([5, None], "null"), ([5, 5], "repeated"), ([2, 70, 99], "70 is already")],
)
def test_key_violation_fails_write_and_leaves_table_unchanged(
    spark, warehouse, new, message
):
    table = warehouse.table("t", key="id")
    table.replace(ids(spark, 1, 70))
    with pytest.raises(KeyViolationError, match=message):
        table.append(ids(spark, *new))
    table.append(ids(spark, 2))
    assert (read_stored_ids(table), table.highest_key) == ([1, 2, 70], 70)


def test_failed_or_interrupted_write_leaves_table_unchanged(
    spark, warehouse, stop_before_publishing
):
    table = warehouse.table("t")
    table.replace(ids(spark, 1))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter("assert_true(id != 99) is null"))
    stop_before_publishing(1)
    with pytest.raises(SimulatedJobFailure):
        table.replace(ids(spark, 2))
    assert read_stored_ids(warehouse.table("t")) == [1]


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    def keep_ids_occurring_once(df):
        return df.groupBy("id").count().filter("count = 1").drop("count")

    table = warehouse.table("t", key="id", partition="id div 10")
    table.replace(ids(spark, 1, 11, 12, 21))
    unaffected_folders = table.folders([0])
    for _ in range(2):
        table.merge(
            ids(spark, 12, 21, 35), ["id"], keep_ids_occurring_once, LoadId("changes")
        )
    assert read_stored_ids(table) == [1, 11, 35]
    assert (table.folders([0]), table.folders([2])) == (unaffected_folders, [])
    assert values(table.read([1, 2])) == [(11,)]


def test_merge_deletes_superseded_partitions(spark, warehouse):
    table = warehouse.table("t", partition="id div 10")
    table.replace(ids(spark, 1, 11))
    unaffected_folder, superseded_folder = map(Path, table.folders([0, 1]))
    table.merge(ids(spark, 12), ["id"], lambda df: df)
    assert (unaffected_folder.exists(), superseded_folder.exists()) == (True, False)
    assert read_stored_ids(table) == [1, 11, 12]


def test_multi_table_transaction_is_atomic(spark, warehouse):
    table, other_table, reader = map(warehouse.table, ("one", "other", "one"))
    table.replace(ids(spark, 1))
    for _ in range(2):
        with pytest.raises(SimulatedJobFailure), together(table, other_table):
            table.merge(ids(spark, 2), ["id"], lambda df: df)
            other_table.replace(ids(spark, 9))
            raise SimulatedJobFailure
    assert (
        read_stored_ids(table) == read_stored_ids(reader) == [1]
        and not other_table.exists()
    )
    with together(table, other_table):
        table.append(ids(spark, 3))
        table.append(ids(spark, 4))
        other_table.append(ids(spark, 5))
        assert (read_stored_ids(table), read_stored_ids(reader)) == ([1, 3, 4], [1])
    assert (read_stored_ids(reader), read_stored_ids(warehouse.table("other"))) == (
        [1, 3, 4],
        [5],
    )


def test_reopened_table_retains_key_partitioning_and_load_ids(spark, warehouse):
    warehouse.table("t", key="id", partition="id div 10").replace(ids(spark, 1, 11))
    table = warehouse.table("t")
    table.append(ids(spark, 12), LoadId("later"))
    table.compact()
    assert values(table.read([1])) == [(11,), (12,)] and len(table.folders([1])) == 1
    assert table.has_load(LoadId("later"))
    with pytest.raises(KeyViolationError):
        table.append(ids(spark, 1))


def test_cleanup_deletes_only_folders_from_current_run(spark, warehouse):
    previous_writer = warehouse.table("t")
    current_writer = warehouse.table("t")
    previous_writer.replace(ids(spark, 1))
    (previous_folder,) = map(Path, previous_writer.folders())
    current_writer.replace(ids(spark, 2))
    (current_folder,) = map(Path, current_writer.folders())
    current_writer.vacuum()
    assert current_folder.exists()
    current_writer.drop()
    assert (current_folder.exists(), previous_folder.exists()) == (False, True)
    assert current_writer.unused_folders() == [previous_folder.name]
    with pytest.raises(FileNotFoundError):
        previous_writer.read()


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.table("../other")


def test_version_file_is_never_overwritten(spark, out_dir):
    folder = Folder(spark, out_dir)
    folder.add_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_storage_stats_count_only_data_files(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(0, 100, numPartitions=3))
    table.append(spark.range(0))
    files = list(Path(table.path).rglob("part-*.parquet"))
    expected = [("t", 100, 4, sum(file.stat().st_size for file in files))]
    assert values(get_storage_stats(spark, {"t": table.folders()})) == expected


def test_staged_data_remains_in_checkpoint_dir_until_scope_exits(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = stage(spark.range(10), "lasting")
    with scratch_scope(spark):
        assert stage(spark.range(10), "passing").count() == 10
        assert list(checkpoint_dir.glob("*/passing-*"))
    assert not list(checkpoint_dir.glob("*/passing-*"))
    assert list(checkpoint_dir.glob("*/lasting-*")) and outer_scope_df.count() == 10


def test_scratch_root_falls_back_to_temp_dir_only_in_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_scratch_root(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn"))
