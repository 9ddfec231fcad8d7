"""Test range-based operators against window functions on skewed data (1/3 of rows share a key)."""

import dataclasses
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, rank, spark_partition_id, struct

from tests.support import assert_same_rows, physical_plan, values
from tillwatch.operators import copies
from tillwatch.operators.calendar import fill_missing_days
from tillwatch.operators.keys import find_id_gaps, with_key_presence
from tillwatch.operators.ordered import (
    sort_with_rank,
    with_previous,
    with_row_number,
    with_running_sum,
)
from tillwatch.operators.ranges import (
    RANGE_COLUMN,
    RangeBounds,
    running_frame,
    unbounded_frame,
)
from tillwatch.operators.top import (
    prefilter_top_n,
    get_latest_per_key,
    get_top_n,
    get_top_n_per_group,
)
from tillwatch.session import session_settings
from tillwatch.sources.scratch import stage

ROWS = 12_000


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(ROWS).selectExpr(
        "id",
        "case when id % 3 = 0 then 0 when id % 7 != 0 then id % 500 end as key",
        "case when id % 5 < 2 then 7 when id % 11 != 0 then pmod(hash(id), 900) end as value",
        "pmod(hash(id, 1), 9) - 4 as amount",
    )


def max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_hot_keys_are_split_into_small_ranges(rows):
    bounds = RangeBounds.sample(rows, ["value", "id"], ["key"])
    assert max_group_size(bounds.assign(rows), "key", RANGE_COLUMN) < ROWS / 20
    assert values(rows.filter(bounds.is_cut).select("key").distinct()) == [
        (None,),
        (0,),
    ]


def test_rows_with_identical_timestamps_are_split_into_ranges(rows):
    rows = rows.selectExpr("id", "timestamp_ntz '2023-03-12 02:30:00.123456' as ts")
    assert (
        max_group_size(
            RangeBounds.sample(rows, ["ts", "id"]).assign(rows), RANGE_COLUMN
        )
        < ROWS / 20
    )


def test_skewed_sort_value_is_split_across_ranges(rows):
    ranged_df = RangeBounds.sample(rows, ["value", "id"]).assign_parting_ties(rows)
    assert max_group_size(ranged_df, RANGE_COLUMN) < ROWS / 20


def redelivered(df, hot_row_copies):
    copy_count_sql = (
        f"case when id = 3 then {hot_row_copies} when id % 10 = 0 then 2 else 1 end"
    )
    return df.selectExpr("*", f"explode(sequence(1, {copy_count_sql})) as copy").drop(
        "copy"
    )


@pytest.mark.parametrize(
    ("copies_of_one_row", "merged_first"), [(3, False), (ROWS // 2, True)]
)
def test_deduplication_adds_shuffle_only_when_duplicates_would_fill_a_range(
    rows, copies_of_one_row, merged_first
):
    duplicated_df = redelivered(rows, copies_of_one_row)
    bounds = RangeBounds.sample(duplicated_df, ["amount", "id"], ["key"])
    deduplicated_df = bounds.assign_dropping_copies(duplicated_df).drop(RANGE_COLUMN)
    assert_same_rows(deduplicated_df.collect(), rows.collect())
    assert ("Aggregate" in physical_plan(deduplicated_df)) == merged_first


def test_deduplication_splits_only_hot_keys_across_partitions(spark, rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        deduplicated_df = copies.deduplicate_within_groups(
            redelivered(rows, 3), ["key"], "id"
        )
        assert_same_rows(deduplicated_df.collect(), rows.collect())
        key_partitions_df = deduplicated_df.select(
            "key", spark_partition_id().alias("task")
        )
        split_keys_df = (
            key_partitions_df.distinct().groupBy("key").count().filter("count > 1")
        )
        assert values(split_keys_df, "key") == [(None,), (0,)]
        assert max_group_size(key_partitions_df, "task") < ROWS / 5
    assert physical_plan(deduplicated_df).count("Exchange") == 1


def test_heavily_duplicated_row_is_aggregated_before_shuffle(rows):
    duplicated_df = stage(redelivered(rows, ROWS // 2), "repeated")
    deduplicated_df = copies.deduplicate_within_groups(duplicated_df, ["key"], "id")
    assert_same_rows(deduplicated_df.collect(), rows.collect())
    assert "Aggregate" in physical_plan(deduplicated_df).split("Exchange")[1]


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("cuts", ["sampled", "none", "shuffled"])
def test_results_match_window_functions_for_any_range_bounds(rows, keys, cuts):
    bounds = RangeBounds.sample(
        rows.limit(0) if cuts == "none" else rows, ["value", "id"], keys
    )
    if cuts == "shuffled":
        bounds = dataclasses.replace(
            bounds, cuts=random.Random(1).sample(bounds.cuts, 25)
        )
    window = Window.partitionBy(*keys).orderBy("value", "id")
    total = F.sum("amount")
    assert_same_rows(
        with_running_sum(rows, bounds, col("amount"), "running", "total").collect(),
        rows.select(
            "*", total.over(running_frame(window)), total.over(unbounded_frame(window))
        ).collect(),
    )
    assert_same_rows(
        with_previous(rows, bounds, ["value"], "previous").collect(),
        rows.select("*", lag(struct("value")).over(window)).collect(),
    )


def test_row_numbers_do_not_depend_on_partitioning(rows):
    for partitioned_df in (rows.coalesce(1), rows.repartition(13)):
        numbered_df = with_row_number(
            partitioned_df, RangeBounds.sample(partitioned_df, ["id"]), "n", "size"
        )
        assert numbered_df.filter(f"n = id + 1 and size = {ROWS}").count() == ROWS


def test_sort_with_rank_sorts_with_single_range_shuffle(rows):
    ranked_df = sort_with_rank(rows, col("value"), "id", "rank")
    expected_df = rows.withColumn("rank", rank().over(Window.orderBy("value")))
    assert ranked_df.collect() == expected_df.orderBy("value", "id").collect()
    assert physical_plan(ranked_df).count("REPARTITION_BY_NUM") == 1
    assert "rangepartitioning" not in physical_plan(ranked_df)


def test_top_n_matches_prefix_of_full_sort(rows):
    order_by = [desc("value"), col("id")]
    top_df = get_top_n(rows, 50, order_by)
    assert [row.id for row in top_df.collect()] == [
        row.id for row in rows.orderBy(*order_by).head(50)
    ]
    assert "TakeOrderedAndProject" in physical_plan(top_df)


def test_prefilter_retains_top_n_despite_duplicates(spark):
    df = spark.range(3000).selectExpr(
        "least(id, 1999) as id", "least(id, 1999) * 2 as value"
    )
    candidate_ids = {
        row_id for (row_id,) in values(prefilter_top_n(df, "value", "id", 20), "id")
    }
    assert set(range(1980, 2000)) <= candidate_ids and len(candidate_ids) < 50


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_per_group(rows, count):
    order_by = [desc("value"), col("id")]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    assert_same_rows(
        get_top_n_per_group(rows, ["key"], count, order_by).collect(),
        rows.withColumn("place", row_number).filter(col("place") <= count).collect(),
    )


def test_returns_latest_row_per_key_even_with_nulls(spark):
    df = spark.sql("values (1, 'a', 1), (1, null, 2), (null, 'c', 1) as t(k, v, n)")
    assert values(get_latest_per_key(df, ["k"], ["n"])) == [
        (None, "c", 1),
        (1, None, 2),
    ]


def test_missing_days_are_filled_with_zero(spark):
    daily_df = spark.sql(
        "values (date '2024-02-28', 5), (date '2024-03-01', 7) as t(day, n)"
    )
    expected = [("2024-02-28", 5), ("2024-02-29", 0), ("2024-03-01", 7)]
    assert values(fill_missing_days(daily_df, "day")) == expected


IDS = [
    -(2**63),
    -65,
    -64,
    -1,
    0,
    *range(60, 200),
    255,
    256,
    10**15,
    2**63 - 2,
    2**63 - 1,
]


def test_finds_id_gaps_across_block_boundaries_and_full_bigint_range(spark):
    ids = sorted({*IDS, *random.Random(3).sample(range(300, 3000), 2000)})
    df = spark.createDataFrame([(n,) for n in [*ids, 0, None]], "key bigint")
    expected = [(a + 1, b - 1) for a, b in zip(ids, ids[1:]) if b - a > 1]
    assert values(find_id_gaps(df, "key")) == expected


def test_key_presence(spark):
    lookup_keys = [
        None,
        -(2**63),
        -66,
        -65,
        1,
        63,
        64,
        254,
        10**15,
        10**15 + 64,
        2**63 - 1,
    ]
    existing_df = spark.createDataFrame([(n,) for n in IDS], "key bigint")
    df = spark.createDataFrame([(n,) for n in lookup_keys], "key bigint")
    assert values(with_key_presence(df, existing_df, "key", "found")) == [
        (n, n in IDS) for n in lookup_keys
    ]
