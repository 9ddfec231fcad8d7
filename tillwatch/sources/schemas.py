"""Declared schemas of the input tables."""

MONEY = "decimal(19,4)"
MONEY_SUM = "decimal(29,4)"
AMOUNT = "decimal(12,2)"
AMOUNT_SUM = "decimal(22,2)"

SCHEMAS = {
    "order_header": f"""
        sales_order_id bigint, order_date timestamp_ntz, ship_date timestamp_ntz,
        purchase_order_number string, account_number string,
        currency_rate_id bigint, sub_total {MONEY}""",
    "order_detail": f"""
        detail_id bigint, sales_order_id bigint, product_id bigint, order_qty int,
        unit_price {MONEY}, unit_discount decimal(5,4), line_total {MONEY},
        tracking_number string""",
    "currency_rate": f"""
        currency_rate_id bigint, rate_date date, currency_code string, average_rate {MONEY}""",
    "sale_ledger": f"""
        sale_id bigint, sale_date date, total {AMOUNT}, freight {AMOUNT}""",
    "sale_intake": """
        intake_id bigint, received_at timestamp_ntz, sold_at string,
        total double, freight double""",
    "sale_batches": f"""
        entry_id bigint, batch_id bigint, received_at timestamp_ntz,
        sale_id bigint, sale_date date, total {AMOUNT}, freight {AMOUNT}""",
    "exec_log": """
        exec_id bigint, ts timestamp_ntz, sql_handle bigint, start_offset int, end_offset int,
        parent_exec_id bigint, compat_level int, est_rows bigint, actual_rows bigint,
        ideal_kb bigint, grant_kb bigint, used_kb bigint,
        elapsed_us bigint, cpu_us bigint, logical_reads bigint""",
    "statement_counters": """
        counter_id bigint, polled_at timestamp_ntz,
        sql_handle bigint, start_offset int, end_offset int,
        creation_time timestamp_ntz, execution_count bigint,
        total_grant_kb bigint, last_grant_kb bigint, min_grant_kb bigint, max_grant_kb bigint,
        total_used_kb bigint, last_used_kb bigint, min_used_kb bigint, max_used_kb bigint,
        last_ideal_kb bigint,
        total_elapsed_us bigint, last_elapsed_us bigint,
        min_elapsed_us bigint, max_elapsed_us bigint,
        total_reads bigint, last_reads bigint, min_reads bigint, max_reads bigint""",
    "statement_text": """
        sql_handle bigint, object_id bigint, batch_text string""",
    "catalog_objects": """
        object_id bigint, schema_name string, object_name string, object_type string""",
}
