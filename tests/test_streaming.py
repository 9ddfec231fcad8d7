"""Test streaming jobs across micro-batches and restarts, with late and duplicate rows."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import make_records, values
from tillwatch.session import session_settings
from tillwatch.sources.stored import LoadId, Warehouse
from tillwatch.streaming.executions import stream_execution_stats, stream_hourly_spills
from tillwatch.streaming.grants import stream_grant_state
from tillwatch.streaming.orders import (
    stream_bulk_order_headers,
    stream_converted_totals,
)
from tillwatch.streaming.runs import STREAM_SHUFFLE_PARTITIONS
from tillwatch.streaming.sales import stream_daily_sales, stream_sale_ingest

# Number of writes per micro-batch for each streaming job.
STREAMS = {
    stream_daily_sales: 1,
    stream_converted_totals: 1,
    stream_execution_stats: 2,
    stream_hourly_spills: 2,
    stream_sale_ingest: 3,
    stream_bulk_order_headers: 4,
    stream_grant_state: 3,
}
INPUTS = generate_edge_case_tables(seed=3)


def get_input_batch(batch_index):
    streaming_tables = {
        name: rows for name, rows in INPUTS.items() if name != "currency_rate"
    }
    return {name: rows[batch_index::3] for name, rows in streaming_tables.items()}


def test_unmatched_line_is_buffered_until_header_arrives(spark, given, out_dir):
    line_columns = "detail_id sales_order_id order_qty"
    data_dir = given(
        order_header=[{"sales_order_id": 1}],
        order_detail=make_records(line_columns, (10, 2, 6)),
    )
    assert stream_bulk_order_headers(spark, data_dir, out_dir).count() == 0
    given(
        order_header=[{"sales_order_id": 2}],
        order_detail=make_records(line_columns, (11, 1, 9), (12, 1, 5), (13, 0, 9)),
    )
    matched_df = stream_bulk_order_headers(spark, data_dir, out_dir)
    assert values(matched_df, "detail_id", "sales_order_id") == [(10, 2), (11, 1)]
    assert values(
        Warehouse(spark, out_dir).table("waiting_lines").read(), "detail_id"
    ) == [(13,)]


def generate_history(row_count):
    """Generate `row_count` rows each of order headers, order lines and statement executions."""
    ids = range(1, row_count + 1)
    return {
        "order_header": [{}] * row_count,
        "order_detail": [
            {"sales_order_id": n if n % 2 else -n, "order_qty": 9} for n in ids
        ],
        # Use sparse execution IDs so that even the deduplication state has one row per ID.
        "exec_log": make_records(
            "exec_id sql_handle ts grant_kb",
            *[(64 * n, n, "2023-12-04 12:00", 8) for n in ids]
        ),
    }


def test_in_order_executions_update_state_without_rescanning_day(
    spark, given, out_dir, rows_read
):
    data_dir = given(exec_log=[{"grant_kb": 8}] * 5000)
    stream_grant_state(spark, data_dir, out_dir)
    given(exec_log=make_records("exec_id grant_kb", (5001, 16), (5002, 16)))
    assert 0 < rows_read(lambda: stream_grant_state(spark, data_dir, out_dir)) < 100
    state = values(
        stream_grant_state(spark, data_dir, out_dir), "exec_id", "grant_state"
    )
    assert state == [(5002, "Yes: Stable")]


def test_late_execution_corrects_grant_state(spark, given, out_dir):
    exec_columns = "exec_id ts grant_kb"
    data_dir = given(
        exec_log=make_records(
            exec_columns, (1, "2023-12-01", 100), (2, "2023-12-20", 100)
        )
    )
    state = values(
        stream_grant_state(spark, data_dir, out_dir), "exec_id", "grant_state"
    )
    assert state == [(2, "Unadjusted")]
    given(exec_log=make_records(exec_columns, (3, "2023-12-01 10:00", 200)))
    state = values(
        stream_grant_state(spark, data_dir, out_dir), "exec_id", "grant_state"
    )
    assert state == [(2, "Yes: Adjusting")]


def test_grant_state_includes_execution_with_outlier_timestamp(spark, given):
    data_dir = given(
        exec_log=make_records("ts grant_kb", ("1582-10-10", 100), ("2023-12-20", 200))
    )
    assert values(stream_grant_state(spark, data_dir), "grant_state") == [
        ("Yes: Adjusting",)
    ]


def test_daily_totals_file_count_is_bounded_regardless_of_shuffle_partitions(
    spark, small_dir, out_dir
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert (
            len(stream_daily_sales(spark, small_dir, out_dir).inputFiles())
            <= STREAM_SHUFFLE_PARTITIONS
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_stream_raises_when_tables_exist_without_checkpoint(
    spark, given, out_dir, tmp_path
):
    data_dir = given(sale_ledger=[{"sale_id": 1}])
    stream_daily_sales(spark, data_dir, out_dir)
    copied_dir = shutil.copytree(
        out_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("_progress")
    )
    with pytest.raises(FileNotFoundError, match="is gone"):
        stream_daily_sales(spark, data_dir, str(copied_dir))


def test_stream_keeps_running_with_processing_time_trigger(spark, given, out_dir):
    data_dir = given(sale_ledger=[{"sale_id": 1}])
    table = Warehouse(spark, out_dir).table("live_daily_sales")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not table.has_load(LoadId("live_daily_sales", batch_id)):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_daily_sales, spark, data_dir, out_dir, every="200 milliseconds"
        )
        try:
            wait_for_batch(0)
            given(sale_ledger=[{"sale_id": 2}])
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(stream_future.result(), "sale_count") == [(2,)]
