"""Check that approximate results match exact results within their stated error bounds."""

import bisect
import math

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import run_sql, values
from tillwatch.plans.estimates.sampling import sample_sales, sampled_sales_estimate
from tillwatch.plans.estimates.sketches import (
    approx_distinct_statements,
    approx_elapsed_quantiles,
    approx_heavy_statements,
    approx_price_bands,
)


@pytest.fixture(scope="module", params=["large", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "large":
        return str(data_root / "sf0.1")
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=4)


def assert_near_rank(sorted_values, value, quantile, rank_error):
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    tolerance = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank, f"{value} doesn't occur"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_elapsed_quantiles(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        "SELECT ts::DATE, compat_level, list(elapsed_us ORDER BY elapsed_us)"
        " FROM exec_log GROUP BY ALL",
    )
    times_by_group = {(day, level): sorted_times for day, level, sorted_times in groups}
    for day, level, count, *estimates in approx_elapsed_quantiles(
        spark, data_dir
    ).collect():
        sorted_times = times_by_group.pop((day, level))
        assert count == len(sorted_times)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert_near_rank(sorted_times, estimate, quantile, 0.002)
    assert not times_by_group


def test_price_bands(spark, data_dir):
    _, rows = run_sql(
        data_dir, "SELECT unit_price FROM order_detail WHERE unit_price IS NOT NULL"
    )
    prices = sorted(price for (price,) in rows)
    boundaries = approx_price_bands(spark, data_dir).collect()
    assert [boundary.cut_no for boundary in boundaries] == list(range(1, 20))
    assert {boundary.priced_lines for boundary in boundaries} == {len(prices)}
    for boundary in boundaries:
        assert_near_rank(prices, boundary.cut_price, boundary.cut_no / 20, 0.001)


def test_distinct_statements(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """
        WITH runs AS (
            SELECT ts::DATE AS day, (sql_handle, start_offset, end_offset) AS s FROM exec_log)
        SELECT d.day, count(*) FILTER (r.day = d.day), count(DISTINCT s) FILTER (r.day = d.day),
               count(DISTINCT s)
        FROM (SELECT DISTINCT day FROM runs) d JOIN runs r ON r.day BETWEEN d.day - 6 AND d.day
        GROUP BY d.day ORDER BY d.day""",
    )
    estimates = sorted(approx_distinct_statements(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    for estimate, exact_row in zip(estimates, exact_rows):
        assert estimate[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def assert_heavy_hitters(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        "SELECT sql_handle, start_offset, end_offset, count(*) FROM exec_log GROUP BY ALL",
    )
    exact_counts = {row[:3]: row[3] for row in rows}
    total = sum(exact_counts.values())
    heavy_hitters = {
        row[:3]: row for row in approx_heavy_statements(spark, data_dir).collect()
    }
    assert {
        statement for statement, n in exact_counts.items() if n >= total / 1000
    } <= set(heavy_hitters)
    for statement, row in heavy_hitters.items():
        assert row.log_rows == total and exact_counts[statement] >= total / 2000
        assert abs(row.est_count - exact_counts[statement]) <= total / 2000


def test_heavy_hitters(spark, data_dir):
    assert_heavy_hitters(spark, data_dir)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, given):
    for file_index in range(3):
        near_threshold_handles = [-n for n in range(1, 60) for _ in range(n)]
        handles = [
            *near_threshold_handles,
            *range(file_index * 40_000, (file_index + 1) * 40_000),
        ]
        input_dir = given(exec_log=[{"sql_handle": handle} for handle in handles])
    assert_heavy_hitters(spark, input_dir)


def test_yearly_estimates_lie_within_five_standard_errors(spark, data_dir):
    _, yearly_stats = run_sql(
        data_dir,
        "SELECT year(sale_date), count(*), sum(total), sum(total::DOUBLE ** 2)"
        " FROM sale_ledger WHERE sale_date IS NOT NULL GROUP BY ALL ORDER BY ALL",
    )
    estimates = sorted(sampled_sales_estimate(spark, data_dir).collect())
    for estimate, (year, count, total, sum_of_squares) in zip(
        estimates, yearly_stats, strict=True
    ):
        assert (estimate.sale_year, estimate.est_count) == (
            year,
            10 * estimate.sample_rows,
        )
        assert abs(estimate.est_count - count) <= 15 * math.sqrt(count)
        assert abs(estimate.est_total - total) <= 15 * math.sqrt(sum_of_squares)


def test_sampling_is_independent_of_partitioning_and_other_rows(spark):
    sales_df = spark.range(4000).toDF("sale_id")
    expected_df = sample_sales(sales_df.repartition(7), 10, "seed").filter(
        "sale_id < 2000"
    )
    assert values(sample_sales(sales_df.limit(2000), 10, "seed")) == values(expected_df)
