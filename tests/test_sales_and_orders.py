"""Test example results, row ordering and persisted outputs of the sales and order jobs."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import day

from tests.support import assert_same_rows, make_records, run_sql, values
from tillwatch.jobs import all_jobs, equivalent_sql
from tillwatch.plans.currency.conversion import convert_currency, currency_total_gap
from tillwatch.plans.currency.enlargement import amplify_orders, scaled_order_copies
from tillwatch.plans.currency.repair import rate_gap_repair
from tillwatch.plans.orders.bulk import bulk_account_ranking, bulk_order_headers
from tillwatch.plans.orders.lines import find_lines
from tillwatch.plans.orders.price_bands import price_band_sweep, price_range_layout
from tillwatch.plans.orders.timing import open_orders_per_day, trailing_order_totals
from tillwatch.plans.orders.top_lines import order_top_lines
from tillwatch.plans.quality.control import control_total_journal
from tillwatch.plans.quality.integrity import LARGE_TABLES, table_space_profile
from tillwatch.plans.sales.daily import daily_sales_ranking
from tillwatch.plans.sales.largest import top_sales
from tillwatch.plans.sales.reporting import (
    COPY_NAME,
    columnar_copy,
    drop_columnar_copy,
    sales_load_and_report,
)
from tillwatch.plans.sales.synthetic import (
    generate_sales,
    generate_sales_for_ids,
    synthetic_ledger,
)
from tillwatch.session import session_settings
from tillwatch.sources.inputs import read_table
from tillwatch.sources.stored import Warehouse

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_column_by_file(folders, column):
    files = sorted(file for folder in folders for file in Path(folder).glob("part-*"))
    return [pq.ParquetFile(file).read([column])[column].to_pylist() for file in files]


def read_column_in_file_order(folders, column):
    return [
        value
        for file_values in read_column_by_file(folders, column)
        for value in file_values
    ]


def sort_nulls_first(items):
    return sorted(items, key=lambda value: (value is not None, value))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("daily_sales_ranking", "total"),
        ("top_sales", "sale_id"),
        ("sales_by_month", "month_id"),
        ("price_band_lines", "line_total"),
        ("lines_by_total", "detail_id"),
        ("product_totals", "product_id"),
        ("slowest_executions", "exec_id"),
    ],
)
def test_row_order_matches_equivalent_sql(spark, medium_dir, name, column):
    job = all_jobs()[name]
    with session_settings(spark, NO_COALESCE_CONF):
        result = job(spark, medium_dir)
        actual = [row[column] for row in result.collect()]
    _, expected = run_sql(medium_dir, equivalent_sql(job))
    column_index = result.columns.index(column)
    assert actual == [row[column_index] for row in expected]


def test_ranks_days_by_sum_and_sales_by_total_then_id(spark, given):
    sales = make_records(
        "sale_date total", ("2023-01-01", 60), ("2023-01-01", 60), ("2023-01-02", 100)
    )
    data_dir = given(sale_ledger=[*sales, {"sale_date": None, "total": None}])
    assert [row.total for row in daily_sales_ranking(spark, data_dir).collect()] == [
        120,
        100,
        None,
    ]
    assert [row.sale_id for row in top_sales(spark, data_dir, count=2).collect()] == [
        3,
        1,
    ]


def test_sales_job_writes_sorted_reports(spark, small_dir, out_dir):
    with session_settings(spark, NO_COALESCE_CONF):
        sales_load_and_report(spark, small_dir, out_dir, top_count=50)
    get_table = Warehouse(spark, out_dir).table
    totals = read_column_in_file_order(get_table("daily_totals").folders(), "total")
    assert totals == sort_nulls_first(totals)[::-1]
    assert read_column_in_file_order(
        get_table("largest_sales").folders(), "place"
    ) == list(range(1, 51))
    size_stats = get_table("sales_size").read().first()
    assert (
        size_stats.row_count == get_table("sales").read().count()
        and size_stats.stored_bytes > 0
    )
    assert not get_table("sales_check").exists()


def test_columnar_copy_is_idempotent_and_can_be_dropped(spark, given, out_dir):
    data_dir = given(sale_ledger=make_records("total", (1,), (1,)))
    columnar_copy(spark, data_dir, out_dir)
    assert columnar_copy(spark, data_dir, out_dir).count() == 2
    assert len(drop_columnar_copy(spark, out_dir)) == 2
    assert not Warehouse(spark, out_dir).table(COPY_NAME).exists()
    assert read_table(spark, data_dir, "sale_ledger").count() == 2


def test_generated_sales_are_in_range_and_deterministic(spark, small_dir):
    sales_df = generate_sales(spark, 30_000, as_of="2024-01-01")
    stats_df = sales_df.selectExpr(
        "count(distinct sale_date)",
        "max(sale_date)",
        "max(total)",
        "avg(total)",
        "max(freight)",
    )
    day_count, max_date, max_total, mean_total, max_freight = stats_df.first()
    assert (day_count, max_date) == (1233, dt.date(2023, 12, 31))
    assert 890_000 < max_total <= 891_829 and 890 < max_freight <= 891
    assert float(mean_total) == pytest.approx(891_829 / 2, rel=0.02)
    assert_same_rows(
        generate_sales_for_ids(sales_df.repartition(5), "2024-01-01").collect(),
        sales_df.collect(),
    )
    ledger_df = read_table(spark, small_dir, "sale_ledger")
    synthetic_df = synthetic_ledger(spark, small_dir)
    assert synthetic_df.dtypes == ledger_df.dtypes
    assert values(synthetic_df, "sale_id") == values(ledger_df, "sale_id")


def test_header_repeats_per_bulk_line_but_counts_once_per_account(spark, given):
    data_dir = given(
        order_header=make_records("sub_total currency_rate_id", (10, None), (10, 1)),
        order_detail=make_records(
            "sales_order_id order_qty", (1, 5), (1, 6), (1, 7), (9, 7), (2, None)
        ),
        currency_rate=[{"average_rate": 0}],
    )
    assert values(bulk_order_headers(spark, data_dir), "sales_order_id") == [(1,), (1,)]
    assert values(bulk_account_ranking(spark, data_dir)) == [
        (None, 1, 2, 13, "10.0000", 1)
    ]


def test_band_listings_are_sorted_and_overwritten_on_rerun(spark, medium_dir, out_dir):
    with session_settings(spark, NO_COALESCE_CONF):
        counts = values(
            price_band_sweep(spark, medium_dir, out_dir), "band_high", "line_count"
        )
    listings = Warehouse(spark, out_dir).table("band_listings")
    for upper_bound, count in counts:
        totals = read_column_in_file_order(
            listings.folders([upper_bound]), "line_total"
        )
        assert len(totals) == count and totals == sort_nulls_first(totals)
    assert values(
        price_band_sweep(spark, medium_dir, out_dir, highs=[99]), "line_count"
    ) == [(0,)]
    assert listings.folders() == []


def test_price_layout_range_partitions_all_lines(spark, medium_dir, out_dir):
    with session_settings(spark, NO_COALESCE_CONF):
        price_range_layout(spark, medium_dir, out_dir)
    table = Warehouse(spark, out_dir).table("lines_by_unit_price")
    source_df = read_table(spark, medium_dir, "order_detail")
    assert_same_rows(table.read().collect(), source_df.collect())
    prices_by_file = read_column_by_file(table.folders(), "unit_price")
    files_in_band = [
        prices
        for prices in prices_by_file
        if any(100 <= (price or 0) <= 110 for price in prices)
    ]
    assert len(prices_by_file) == 8 and len(files_in_band) <= 2


def test_line_filters_are_optional(spark, given):
    lines = make_records(
        "product_id order_qty unit_price", (1, 9, 100), (2, None, None)
    )
    data_dir = given(order_detail=lines)
    assert find_lines(spark, data_dir, band=None, above=None).count() == 2
    assert values(
        find_lines(spark, data_dir, None, None, product_id=2), "detail_id"
    ) == [(2,)]


def test_largest_lines_can_be_called_from_sql(spark, given):
    lines = make_records("sales_order_id line_total", (1, None), (1, 5), (1, 9), (1, 9))
    result = order_top_lines(
        spark, given(order_header=[{}, {}], order_detail=lines), count=2
    )
    ranked_lines = values(result, "sales_order_id", "place", "detail_id")
    assert ranked_lines == [(1, 1, 3), (1, 2, 4), (2, 0, None)]
    assert values(spark.sql("select place, detail_id from largest_lines(1, 9)"))[
        -1
    ] == (4, 1)


def test_conversion_rules_differ_for_unmatched_rate_id(spark, given):
    data_dir = given(
        order_header=make_records(
            "currency_rate_id sub_total", (7, 100), (None, 5), (1, 2)
        ),
        currency_rate=[{"average_rate": 3}],
    )
    assert values(currency_total_gap(spark, data_dir)) == [
        ("BASE", 1, "5.0000", "5.0000", 0, None),
        ("UNKNOWN", 1, None, "100.0000", 1, "100.0000"),
        ("ZKA", 1, "0.6666", "0.6666", 0, None),
    ]


def test_conversion_raises_on_zero_rate(spark, given):
    orders = make_records("currency_rate_id sub_total", (1, 2))
    data_dir = given(order_header=orders, currency_rate=[{"average_rate": 0}])
    with pytest.raises(PySparkException, match="zero rate"):
        convert_currency(spark, data_dir).collect()


def test_null_rate_is_filled_with_latest_positive_rate_from_earlier_date(spark, given):
    rates = make_records(
        "rate_date average_rate",
        ("2023-01-01", None),
        ("2023-01-02", 2),
        ("2023-01-02", 4),
        ("2023-01-03", 0),
        ("2023-01-09", None),
        ("2023-01-09", 8),
    )
    orders = make_records("currency_rate_id sub_total", (1, 1), (5, 1))
    data_dir = given(currency_rate=rates, order_header=orders)
    assert values(rate_gap_repair(spark, data_dir)) == [
        (1, "ZKA", None, None, None, None),
        (2, "ZKA", 3, "4.0000", 7, "0.2500"),
    ]


def test_order_copies_are_independent_of_append_batch_size(spark, small_dir):
    incremental_df = amplify_orders(
        spark, small_dir, copies=3, copies_per_append=1, seed="other"
    )
    single_batch_df = amplify_orders(spark, small_dir, copies=3, seed="other")
    assert_same_rows(incremental_df.collect(), single_batch_df.collect())
    default_factors_df = scaled_order_copies(spark, small_dir, copies=3).select(
        "factor"
    )
    assert (
        default_factors_df.union(single_batch_df.select("factor")).distinct().count()
        == 6
    )


def test_orders_are_open_through_ship_date(spark, given):
    orders = make_records(
        "order_date ship_date",
        ("2023-01-01 10:00", "2023-01-03 01:00"),
        ("2023-01-01", None),
        ("2023-01-04", "2023-01-02"),
    )
    result = open_orders_per_day(spark, given(order_header=orders))
    counts = values(result.withColumn("open_date", day("open_date")))
    assert counts == [(1, 2, 0, 2), (2, 0, 0, 2), (3, 0, 1, 2), (4, 0, 0, 1)]


def test_lookback_windows_end_now_when_as_of_is_none(spark, given):
    data_dir = given(
        order_header=[{"order_date": dt.datetime.now() - dt.timedelta(days=3)}]
    )
    result = trailing_order_totals(spark, data_dir, as_of=None, days_back=[7, 0.5])
    assert values(result, "days_back", "order_count") == [("0.50", 0), ("7.00", 1)]


def test_journal_appends_one_row_per_as_of_timestamp(spark, small_dir, out_dir):
    for as_of in ("2024-01-01", "2024-01-02", "2024-01-01"):
        journal_df = control_total_journal(spark, small_dir, out_dir, as_of)
    assert journal_df.count() == 2


def test_table_sizes_match_file_metadata(spark, medium_dir):
    files = {
        name: Path(medium_dir) / f"{name}.parquet" for name in sorted(LARGE_TABLES)
    }
    expected = [
        (name, pq.read_metadata(path).num_rows, 1, path.stat().st_size)
        for name, path in files.items()
    ]
    assert values(table_space_profile(spark, medium_dir)) == expected
