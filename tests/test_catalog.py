"""Tests for querying the registered views and functions with Spark SQL."""

from tests.support import assert_same_rows, make_records, values
from tillwatch.catalog import register_catalog
from tillwatch.plans.currency.conversion import function_base_total, inline_base_total
from tillwatch.sources.stored import Warehouse
from tillwatch.streaming.sales import stream_daily_sales


def test_registered_sql_functions_match_job_results(spark, small_dir):
    session = spark.newSession()
    register_catalog(session, small_dir)
    from_clause = "order_header left join currency_rate using (currency_rate_id)"
    inline_expr = (
        "if(currency_rate_id is null, sub_total, money_divide(sub_total, average_rate))"
    )
    amount_exprs = {
        inline_base_total: inline_expr,
        function_base_total: "convert_currency(sub_total, average_rate)",
    }
    for job, amount_expr in amount_exprs.items():
        total_df = session.sql(f"select sum({amount_expr}) from {from_clause}")
        assert_same_rows(total_df.collect(), job(spark, small_dir).collect())


def test_registers_views_only_for_existing_tables(spark, given):
    session = spark.newSession()
    order_lines = make_records(
        "sales_order_id unit_price line_total", (1, 5, 10), (1, 15, 30)
    )
    register_catalog(session, given(order_detail=order_lines))
    assert not session.catalog.tableExists("exec_log")
    assert values(session.sql("select detail_id from price_band(0, 9)")) == [(1,)]
    assert values(session.sql("select detail_id from largest_lines(1, 1)")) == [(2,)]


def test_live_table_returns_only_current_rows_before_and_after_compaction(
    spark, given, out_dir
):
    session = spark.newSession()
    for sale_id in (1, 2):
        data_dir = given(sale_ledger=[{"sale_id": sale_id}])
        stream_daily_sales(session, data_dir, out_dir)
    for _ in range(2):
        register_catalog(session, data_dir, out_dir)
        assert values(session.table("live_daily_sales"), "sale_count") == [(2,)]
        Warehouse(session, out_dir).table("live_daily_sales").compact()
