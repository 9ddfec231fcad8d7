"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_as_of_kwargs,
    physical_plan,
    values,
)
from tillwatch.jobs import all_jobs
from tillwatch.operators import joins
from tillwatch.operators.keys import with_key_presence
from tillwatch.operators.ranges import RangeBounds
from tillwatch.operators.top import prefilter_top_n
from tillwatch.plans.workload.reports import PRICE_BAND_QUERIES
from tillwatch.session import session_settings
from tillwatch.sources.inputs import read_table

JOBS = all_jobs()

# Thresholds that make a few thousand rows behave like a table too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.files.maxPartitionBytes": "4m",
}


def get_job_plan(spark, name, data_dir, **job_kwargs):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return physical_plan(
            JOBS[name](spark, data_dir, **get_as_of_kwargs(JOBS[name]), **job_kwargs)
        )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("price_band_lines", "LessThanOrEqual(unit_price,12600.0000)"),
        ("price_range_layout", "GreaterThanOrEqual(unit_price,100.0000)"),
        ("products_in_band", "LessThanOrEqual(unit_price,12500.0000)"),
        ("rare_bulk_order_headers", "GreaterThan(order_qty,40)"),
        ("trailing_order_totals", "LessThan(order_date,2024-01-01T00:00)"),
        ("grant_convergence", "EqualTo(compat_level,150)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, name, condition):
    assert condition in get_job_plan(spark, name, small_dir)


def test_fractional_price_bound_is_pushed_down(spark, small_dir):
    plan = get_job_plan(spark, "lines_in_band", small_dir, low=99.5)
    assert "GreaterThanOrEqual(unit_price,99.5000)" in plan


def test_daily_ranking_prunes_columns_and_aggregates_before_shuffle(spark, small_dir):
    plan = get_job_plan(spark, "daily_sales_ranking", small_dir)
    assert "struct<sale_date:date,total:decimal(12,2),freight:decimal(12,2)>" in plan
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_sum")


@pytest.mark.parametrize("name", ["order_top_lines", "top_sales_per_day"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_job_plan(spark, name, small_dir)
    )


@pytest.mark.parametrize(
    "name", ["convert_currency", "inclusive_days", "order_top_lines", "polls_with_text"]
)
def test_sql_functions_are_inlined(spark, small_dir, name):
    assert not re.search(
        "Python|NestedLoop|Cartesian", get_job_plan(spark, name, small_dir)
    )


@pytest.fixture
def half_on_one_key(given):
    """Write 8000 lines, orders and polls, with half of each sharing an order ID, rate ID or SQL handle."""
    for file_index in range(4):
        ids = range(file_index * 2000, (file_index + 1) * 2000)
        skewed_keys = {n: 0 if n % 2 else n for n in ids}
        data_dir = given(
            order_detail=[
                {"detail_id": n, "sales_order_id": skewed_keys[n], "order_qty": 9}
                for n in ids
            ],
            order_header=[
                {"sales_order_id": n, "currency_rate_id": skewed_keys[n] or None}
                for n in ids
            ],
            currency_rate=[{"currency_rate_id": n} for n in ids],
            statement_counters=[
                {"counter_id": n, "sql_handle": skewed_keys[n]} for n in ids
            ],
            statement_text=[
                {"sql_handle": n, "batch_text": PRICE_BAND_QUERIES} for n in ids
            ],
            catalog_objects=[{"object_id": n} for n in ids],
        )
    return data_dir


@pytest.mark.parametrize(
    "name", ["bulk_order_headers", "lines_with_headers", "statement_report"]
)
def test_hot_key_is_salted_without_aqe(spark, half_on_one_key, name):
    with session_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        result = JOBS[name](spark, half_on_one_key)
        rows_per_partition = Counter(result.select(spark_partition_id()).collect())
    assert rows_per_partition.total() == 8000
    assert max(rows_per_partition.values()) < 8000 / 5


def test_text_search_for_one_function_is_spread_across_partitions(spark, given):
    function_record = {
        "schema_name": "s",
        "object_name": "f",
        "object_type": "scalar_function",
    }
    data_dir = given(
        statement_text=[{"object_id": 1}] * 4000, catalog_objects=[function_record]
    )
    with session_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        report_df = JOBS["function_inlining_report"](spark, data_dir)
        rows_per_partition = Counter(report_df.select(spark_partition_id()).collect())
    assert rows_per_partition.total() == 4000
    assert max(rows_per_partition.values()) < 4000 / 4


def test_null_rate_id_triggers_skew_join_when_rates_are_not_broadcast(
    spark, half_on_one_key
):
    with session_settings(spark, LARGE_SCALE_CONF):
        result = JOBS["rated_orders"](spark, half_on_one_key)
        assert len(result.collect()) == 8000
    assert "SortMergeJoin(skew=true)" in physical_plan(result)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    key_expr = (
        "case id % 6 when 0 then 1 when 1 then null when 2 then -5 else id end as key"
    )
    skewed_df = spark.range(6000).selectExpr("id", key_expr)
    lookup_df = spark.range(3000).selectExpr("int(id) as key", "id * 2 as value")
    joined_df = joins.lookup_join(
        skewed_df, lookup_df, RangeBounds.sample(skewed_df, ["id"], ["key"]), how
    )
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )


def test_hot_key_triggers_skew_join_in_bitmask_lookup(spark):
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 5, id) as key"
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        flagged_df = with_key_presence(
            skewed_df, spark.range(1000).toDF("key"), "key", "found"
        )
        flagged_df.collect()
    assert "SortMergeJoin(skew=true)" in physical_plan(flagged_df)


@pytest.mark.parametrize(
    "name",
    [
        "execution_stats",
        "statement_regressions",
        "hint_usage",
        "execution_counters_merge",
    ],
)
def test_log_summaries_match_sql_with_many_shuffle_partitions(spark, small_dir, name):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "256"}):
        assert_matches_sql(JOBS[name](spark, small_dir), JOBS[name], small_dir)


@pytest.mark.parametrize("partitions", ["8", "512"])
def test_execution_stats_avoids_sort_regardless_of_partition_count(
    spark, small_dir, partitions
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        plan = get_job_plan(spark, "execution_stats", small_dir)
    assert "Sort" not in plan and plan.count("Exchange") == 2 and "_salt" in plan


def test_price_band_lines_scans_rows_three_times(spark, given, rows_read):
    lines = [{"unit_price": 200, "line_total": n % 700} for n in range(5000)]
    data_dir = given(order_detail=lines)
    assert rows_read(
        lambda: JOBS["price_band_lines"](spark, data_dir).collect()
    ) == 3 * len(lines)


@pytest.mark.parametrize("distinct_totals", [1, 5000])
def test_top_sales_prefilters_rows_before_final_merge(spark, given, distinct_totals):
    data_dir = given(
        sale_ledger=[{"total": -(n % distinct_totals)} for n in range(5000)]
    )
    top_sales_df = JOBS["top_sales"](spark, data_dir, count=20)
    assert [row.sale_id for row in top_sales_df.collect()] == list(range(1, 21))
    assert "Filter" in physical_plan(top_sales_df) and "Coalesce" not in physical_plan(
        top_sales_df
    )
    assert (
        prefilter_top_n(
            read_table(spark, data_dir, "sale_ledger"), "total", "sale_id", 20
        ).count()
        < 50
    )


def test_grant_waste_ranking_resolves_names_without_shuffling_texts_or_catalog(
    spark, small_dir
):
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = get_job_plan(spark, "grant_waste_ranking", small_dir)
    assert "statement_text" not in plan
    no_exchange_pattern = r"\n(?:(?!.*Exchange).*\n)*"
    assert re.search(
        f"BroadcastHashJoin .*LeftSemi.*{no_exchange_pattern}.*catalog_objects", plan
    )


def test_top_lines_splits_large_order_even_with_high_limit(spark, given):
    lines = [{"sales_order_id": 1, "line_total": n} for n in range(5100)]
    data_dir = given(order_header=[{}], order_detail=lines)
    top_lines_df = JOBS["order_top_lines"](spark, data_dir, count=5000)
    assert re.search(
        r"hashpartitioning\(sales_order_id#\w+, _w", physical_plan(top_lines_df)
    )
    assert values(top_lines_df, "place", "detail_id") == [
        (n, 5101 - n) for n in range(1, 5001)
    ]
    assert spark.sql("select * from largest_lines(1, 9999)").count() == 5100
