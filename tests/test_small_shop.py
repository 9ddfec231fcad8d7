"""Test jobs against hand-calculated results for a small, fictional shop dataset."""

import hashlib
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pytest

from tests.support import make_records, values, write_tables
from tillwatch.jobs import all_jobs

JOBS = all_jobs()

SHOP_TABLES = {
    "sale_ledger": make_records(
        "sale_id sale_date total freight",
        (1, "2023-03-01", 10, 1),
        (2, "2023-03-01", None, 2),
        (5, "2023-03-02", 5, None),
        (6, "2023-03-08", 90, 4),
        (9_000_000_000, None, -1, 8),
    ),
    "currency_rate": make_records(
        "currency_code average_rate", ("ZKA", 3), ("ZKB", None)
    ),
    "order_header": make_records(
        "order_date ship_date purchase_order_number account_number currency_rate_id sub_total",
        ("2023-01-31 23:00", "2023-02-01 01:00", "P1", "A", 1, 2),
        ("2023-03-12 02:30", None, None, "A", 1, 30),
        ("2023-03-01", "2023-03-10", "", None, None, 100),
        ("2023-03-02", "2023-03-01", None, "b", 2, 7),
        ("2023-03-03", "2023-03-04 12:00", None, "B", 9, None),
    ),
    "order_detail": make_records(
        "sales_order_id product_id order_qty unit_price unit_discount line_total",
        (1, 1, 3, "0.6667", None, 2),
        (2, 1, 6, 10, "0.5", 30),
        (3, 2, 41, 100, 0, 4100),
        (3, 2, 5, 200, 0, None),
        (5, 2, 0, 1, 0, 0),
        (8, 3, None, 1, 0, 1),
    ),
    "sale_intake": make_records(
        "sold_at total", (" 2023-05-06 10:00:00", 1.005), ("31/12/2023", 1e10)
    ),
    "catalog_objects": make_records(
        "schema_name object_name object_type", ("s", "p", "procedure")
    ),
    "statement_text": make_records(
        "object_id batch_text",
        (1, "ab📦def  "),
        (None, "SELECT 1"),
        (None, "select  'x', 22"),
        (7, None),
    ),
    "exec_log": make_records(
        "exec_id sql_handle start_offset end_offset compat_level"
        " est_rows actual_rows ideal_kb grant_kb used_kb elapsed_us",
        *[(1, 1, 2, 10, 140, 0, 100, 10, 100, 10, 9)] * 2,
        (2, 1, 2, 10, 140, 4, 4, 15, 20, 10, 4),
        (3, 1, 2, 10, 150, 50, 5, 40, 30, None, 2),
        (4, 2, 0, -1, 150, None, 1, None, 200, 0, 7),
        (5, 9, 0, -1, None, 1, 1, 0, 0, 0, 1),
    ),
    "statement_counters": make_records(
        "sql_handle polled_at execution_count total_elapsed_us min_elapsed_us max_elapsed_us"
        " total_grant_kb total_used_kb max_grant_kb",
        (1, "2023-11-02", 1, 999, 999, 999, 0, 0, 5),
        (1, "2023-11-03", 2, 7500, 999, 6501, 30, 20, 8),
        (2, "2023-11-02", 1, 2500, 2500, 2500, None, None, None),
    ),
}

EXPECTED_DAILY_TOTALS = [(None, 1, "-1.00", "8.00"), ("2023-03-01", 2, "10.00", "3.00")]
EXPECTED_DAILY_TOTALS += [
    ("2023-03-02", 1, "5.00", None),
    ("2023-03-08", 1, "90.00", "4.00"),
]
EXPECTED_SALES = [
    (1, "10.00"),
    (2, None),
    (5, "5.00"),
    (6, "90.00"),
    (9_000_000_000, "-1.00"),
]
EXPECTED_CONTROL_TOTALS = (
    "sale_ledger",
    "2023-03-01",
    "2023-03-08",
    8,
    5,
    "104.00",
    "15.00",
)

# Job name -> (columns to compare, expected rows, optional kwargs). An empty string selects all columns.
EXAMPLES = {
    "table_extract": ("sale_id total", EXPECTED_SALES),
    "stored_sales": ("sale_id total", EXPECTED_SALES),
    "text_extract": (
        "sale_id total",
        [(str(sale_id), total) for sale_id, total in EXPECTED_SALES],
    ),
    "ledger_control_totals": ("", [EXPECTED_CONTROL_TOTALS]),
    "control_total_journal": (
        "",
        [("2024-02-29 00:00:00", *EXPECTED_CONTROL_TOTALS)],
        {"as_of": "2024-02-29"},
    ),
    "daily_sales": ("", EXPECTED_DAILY_TOTALS),
    "peak_sales_days": ("", [("2023-03-08", "90.00", "105.00", 3)]),
    "identity_gaps": ("", [(3, 4, 2), (7, 8_999_999_999, 8_999_999_993)]),
    "daily_sales_trend": (
        "",
        [
            ("2023-03-01", 2, "10.00", "10.00", "10.00", None),
            ("2023-03-02", 1, "5.00", "15.00", "15.00", None),
            *(
                (f"2023-03-0{day}", 0, "0.00", "15.00", "15.00", None)
                for day in range(3, 8)
            ),
            ("2023-03-08", 1, "90.00", "95.00", "105.00", "80.00"),
        ],
    ),
    "order_archive": (
        "",
        [
            (1, "2023-01-31", "2023-02-01", "2.0000"),
            (2, "2023-03-12", None, "30.0000"),
            (3, "2023-03-01", "2023-03-10", "100.0000"),
            (4, "2023-03-02", "2023-03-01", "7.0000"),
            (5, "2023-03-03", "2023-03-04", None),
        ],
    ),
    "order_labels": (
        "",
        [(1, "P1", "A"), (2, "Retail", "A"), (3, "", "Unknown")]
        + [(4, "Retail", "b"), (5, "Retail", "B")],
    ),
    "numbered_orders": (
        "sales_order_id order_no",
        [(1, 10), (2, 30), (3, 15), (4, 20), (5, 25)],
        {"first": 10, "step": 5},
    ),
    "orders_by_month": (
        "month_id order_count",
        [(1, 1), (2, 0), (3, 4), *((month, 0) for month in range(4, 13))],
    ),
    "unshipped_orders": ("sales_order_id", [(2,)]),
    "order_backlog": (
        "sales_order_id age_days",
        [(3, 3), (5, 1)],
        {"as_of": "2023-03-04"},
    ),
    "rushed_orders": (
        "sales_order_id due_by",
        [(1, "2023-01-30 13:00:00"), (4, "2023-02-27 12:00:00")],
    ),
    "orders_by_days_open": ("", [(None, 1), (0, 1), (2, 2), (10, 1)]),
    "account_shipping_delays": (
        "account_number shipped_orders max_days",
        [(None, 1, 9), ("A", 1, 1), ("B", 1, 1), ("b", 1, -1)],
    ),
    "order_rate_status": (
        "sales_order_id rate_status",
        [(1, "rated"), (2, "rated"), (3, "base"), (4, "blank"), (5, "unknown")],
    ),
    "monthly_currency_revenue": (
        "",
        [
            (2023, 1, "January", "ZKA", 1, "0.6666", "0.6666"),
            (2023, 3, "March", "BASE", 1, "100.0000", "100.0000"),
            (2023, 3, "March", "UNKNOWN", 1, "0.0000", "0.0000"),
            (2023, 3, "March", "ZKA", 1, "10.0000", "10.6666"),
            (2023, 3, "March", "ZKB", 1, "7.0000", "7.0000"),
        ],
    ),
    "bulk_order_lines": ("detail_id", [(2,), (3,)]),
    "bulk_order_keys": ("", [(2,), (3,), (3,)], {"above": 4}),
    "rare_bulk_lines": ("detail_id order_qty", [(3, 41)]),
    "find_lines": (
        "detail_id",
        [(3,), (4,)],
        {"band": (10, 200), "above": 4, "product_id": 2},
    ),
    "line_discounts": (
        "detail_id list_value discount",
        [
            (1, "2.0001", "0.0000"),
            (2, "60.0000", "30.0000"),
            (3, "4100.0000", "0.0000"),
            (4, "1000.0000", "0.0000"),
            (5, "0.0000", "0.0000"),
            (6, None, None),
        ],
    ),
    "net_unit_prices": (
        "detail_id net_unit_price",
        [
            (1, "0.6666"),
            (2, "5.0000"),
            (3, "100.0000"),
            (4, None),
            (5, None),
            (6, None),
        ],
    ),
    "repriced_lines": (
        "detail_id unit_price",
        [(1, "0.3334"), (2, "5.0000"), (3, "50.0000"), (4, "100.0000")]
        + [(5, "0.5000"), (6, "0.5000")],
        {"factor": 0.5},
    ),
    "line_total_check": (
        "",
        [(1, 1, "2.0000", "2.0001", "-0.0001"), (4, 3, None, "1000.0000", None)],
    ),
    "order_subtotal_reconciliation": (
        "",
        [
            (3, "mismatch", "100.0000", 2, "4100.0000", "-4000.0000"),
            (4, "no_lines", "7.0000", 0, None, None),
            (5, "null_amount", None, 1, "0.0000", None),
            (8, "no_header", None, 1, "1.0000", None),
        ],
    ),
    "dangling_reference_report": (
        "",
        [
            ("exec_text", 5, 0, 1, 1),
            ("line_order", 6, 0, 1, 1),
            ("order_rate", 5, 1, 1, 1),
            ("text_object", 4, 2, 1, 1),
        ],
    ),
    "column_statistics": (
        "column_name null_count distinct_count max_value top_value top_count",
        [
            ("account_number", 1, 3, "b", "A", 2),
            ("currency_rate_id", 1, 3, "9", "1", 2),
            (
                "order_date",
                0,
                5,
                "2023-03-12 02:30:00.000000",
                "2023-01-31 23:00:00.000000",
                1,
            ),
            ("purchase_order_number", 3, 2, "P1", "", 1),
            ("sales_order_id", 0, 5, "5", "1", 1),
            (
                "ship_date",
                1,
                4,
                "2023-03-10 00:00:00.000000",
                "2023-02-01 01:00:00.000000",
                1,
            ),
            ("sub_total", 1, 4, "100.0000", "2.0000", 1),
        ],
        {"tables": ["order_header"]},
    ),
    "cast_intake": (
        "intake_id sale_date total",
        [(1, "2023-05-06", "1.01"), (2, None, None)],
    ),
    "named_batches": (
        "sql_handle object_name",
        [(1, "p"), (2, "Ad-Hoc"), (3, "Ad-Hoc"), (4, "Ad-Hoc")],
    ),
    "batches_matching": ("sql_handle", [(2,), (3,)], {"pattern": "select _%"}),
    "batches_not_matching": (
        "sql_handle",
        [(1,), (2,)],
        {"pattern": "select _%", "case_sensitive": True},
    ),
    "batch_lengths": ("", [(1, 6, 2), (2, 8, 0), (3, 15, 0), (4, None, None)]),
    "executed_statements": (
        "sql_handle statement",
        [(1, "b📦d"), (2, "SELECT 1"), (9, None)],
    ),
    "statement_slice": (
        "sql_handle object_name text_length command",
        [(1, "p", 6, "ab📦d"), (2, "Ad-Hoc", 8, "SELECT "), (9, "Ad-Hoc", None, None)],
    ),
    "statement_union": ("", [(1, 0, -1), (1, 2, 10), (2, 0, -1), (9, 0, -1)]),
    "adhoc_text_shapes": ("", [("select ?", 2, 2, 1, 7)]),
    "level_comparison": ("", [(1, 2, 10, 2, 1, 6, 2, 1, 1, 1, 1, 3.0, 1.0, 1.0)]),
    "row_estimate_errors": (
        "compat_level runs one_row_guesses far_under far_over max_error typical_error",
        [
            (140, 2, 1, 1, 0, 100.0, pytest.approx(10)),
            (150, 1, 0, 0, 1, 10.0, pytest.approx(10)),
        ],
    ),
    "grant_waste_ranking": (
        "",
        [(1, 2, 0, -1, "Ad-Hoc", 1, 1, 200), (2, 1, 2, 10, "p", 3, 1, 90)],
    ),
    "best_fixed_grant": ("", [(1, 2, 10, 3, 15, 2, 1)]),
    "poll_spreads": ("", [(1, 0, 0, None), (2, 3, 5, 66), (3, 2, 0, None)]),
    "object_cost_rollup": (
        "",
        [
            (None, None, "Ad-Hoc", 1, 1, 2500, 1, None, 0.25),
            (1, "s", "p", 1, 2, 7500, 1, 8, 0.75),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, shop, name):
    columns, expected, *optional_kwargs = EXAMPLES[name]
    result = JOBS[name](spark, shop, **dict(*optional_kwargs))
    assert values(result, *columns.split()) == expected


def draw(hash_input):
    return (
        Decimal(int(hashlib.md5(hash_input.encode()).hexdigest()[:8], 16) % 10**6)
        / 10**6
    )


def test_audit_draws_are_reproducible_without_spark(spark, shop):
    expected = [
        (sale_id, f"{draw(f'{sale_id}:audit'):.6f}") for sale_id, _ in EXPECTED_SALES
    ]
    assert values(JOBS["audit_draws"](spark, shop)) == expected


def test_converted_totals_differ_by_orders_with_missing_rates(spark, shop):
    precision = Decimal("0.0001")
    inline_total = 0
    missing_rate_total = 0
    for copy_number in (1, 2):
        factor = 1 + draw(f"{copy_number}:m")
        scaled = {
            n: (n * factor).quantize(precision, ROUND_HALF_UP) for n in (2, 30, 100, 7)
        }
        inline_total += scaled[100] + sum(
            (scaled[n] / 3).quantize(precision, ROUND_DOWN) for n in (2, 30)
        )
        missing_rate_total += scaled[7]
    totals_df = JOBS["converted_sales_total"](spark, shop, copies=2)
    assert values(totals_df) == [
        (10, str(inline_total), str(inline_total + missing_rate_total))
    ]
