"""Test warehouse loads: load rules, persisted output and reruns after a failure."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.conftest import SimulatedJobFailure
from tests.support import make_records, run_sql, values, write_tables
from tillwatch.operators.keys import KeyViolationError
from tillwatch.plans.loading.batches import ordered_batch_commit, primary_key_check
from tillwatch.plans.loading.facts import order_fact_load
from tillwatch.plans.loading.intake import identity_append, typed_sale_load
from tillwatch.plans.loading.refresh import DailyTotals
from tillwatch.plans.loading.upsert import (
    upsert_entries,
    open_current_sales,
    sale_ledger_upsert,
)
from tillwatch.plans.sales.reporting import sales_load_and_report
from tillwatch.plans.orders.headers import order_archive
from tillwatch.plans.workload.merging import execution_counters_merge
from tillwatch.plans.workload.retention import exec_log_retention
from tillwatch.sources.inputs import read_table
from tillwatch.sources.stored import Warehouse

SALE_COLUMNS = "sale_id sale_date total"
ENTRY_COLUMNS = "received_at sale_id sale_date total"


def stored(spark, out_dir, name):
    return Warehouse(spark, out_dir).table(name).read()


def test_invalid_sales_are_quarantined_with_their_raw_values(spark, given, out_dir):
    intake = make_records(
        "intake_id sold_at total freight",
        (1, " 2023-05-06 23:59:59.999", 1.005, None),
        (1, " 2023-05-06 23:59:59.999", 1.005, None),
        (2, "", 1e10, 1.0),
        (3, None, 1.0, float("inf")),
    )
    assert values(typed_sale_load(spark, given(sale_intake=intake), out_dir)) == [
        (1, "2023-05-06", "1.01", None, None),
        (2, None, None, None, "sold_at"),
        (3, None, None, None, "freight"),
    ]
    rejected = values(
        stored(spark, out_dir, "rejected_sales"), "intake_id", "sold_at", "total"
    )
    assert rejected == [(2, "", 1e10), (3, None, 1.0)]


def test_identity_sequence_continues_across_loads_and_runs(spark, given, out_dir):
    columns = "intake_id received_at sold_at"
    data_dir = given(
        sale_ledger=make_records("sale_id", (3,), (40,)),
        sale_intake=make_records(
            columns,
            (1, "2023-12-02", None),
            (2, "2023-11-02", "soon"),
            (3, "2023-11-03", None),
        ),
    )
    appended_df = identity_append(spark, data_dir, out_dir)
    assert values(appended_df, "sale_id", "intake_id") == [(41, 3), (42, 1)]
    given(
        sale_intake=make_records(
            columns, (3, "2023-11-03", None), (4, "2023-11-01", None)
        )
    )
    assert values(identity_append(spark, data_dir, out_dir), "sale_id", "intake_id")[
        2:
    ] == [(43, 4)]
    assert stored(spark, out_dir, "numbered_sales").count() == 5


def test_upsert_handles_out_of_order_entries(spark, given, out_dir):
    data_dir = given(
        sale_ledger=make_records(
            SALE_COLUMNS, (1, "2023-01-01", 10), (25, "2023-01-01", 20)
        ),
        sale_batches=make_records(
            ENTRY_COLUMNS,
            ("2023-11-02", 1, None, None),
            ("2023-11-01", 1, "2023-01-05", 11),
            ("2023-11-01", 7, "2023-01-05", 70),
        ),
    )
    ledger_df, entries_df = (
        read_table(spark, data_dir, name) for name in ("sale_ledger", "sale_batches")
    )
    table = open_current_sales(
        Warehouse(spark, out_dir), ledger_df, ids_per_partition=10
    )
    unaffected_partition_dirs = table.folders([2])
    for batch_filter in ("entry_id = 1", "entry_id > 1"):
        upsert_entries(table, entries_df.filter(batch_filter))
    expected = [(1, None, 1), (7, "70.00", 3), (25, "20.00", None)]
    assert values(table.read(), "sale_id", "total", "entry_id") == expected
    assert table.folders([2]) == unaffected_partition_dirs


def test_entries_with_null_keys_are_quarantined(spark, given, out_dir):
    entries = make_records("entry_id sale_id", (1, None), (1, None), (2, 5))
    result_df = sale_ledger_upsert(
        spark, given(sale_ledger=[], sale_batches=entries), out_dir
    )
    assert values(result_df, "sale_id", "outcome") == [(5, "inserted")]
    assert values(stored(spark, out_dir, "keyless_entries"), "entry_id") == [(1,)]


def test_daily_totals_apply_date_corrections_and_ignore_stale_updates(
    spark, given, out_dir
):
    data_dir = given(
        sale_ledger=make_records(
            SALE_COLUMNS,
            (1, "2021-01-01", 10),
            (2, "2022-01-01", 5),
            (3, "2022-01-01", None),
        ),
        sale_batches=make_records(
            ENTRY_COLUMNS,
            ("2023-11-05", 1, "2023-01-01", 11),
            ("2023-11-05", 2, None, 6),
            ("2023-11-01", 1, "2020-01-01", 99),
        ),
    )
    entries_df = read_table(spark, data_dir, "sale_batches")
    totals = DailyTotals(
        Warehouse(spark, out_dir), read_table(spark, data_dir, "sale_ledger")
    )
    totals.apply(entries_df.filter("entry_id < 3"))
    totals.apply(entries_df)
    assert values(totals.read(), "sale_date", "sale_count", "total") == [
        (None, 1, "6.00"),
        ("2022-01-01", 1, None),
        ("2023-01-01", 1, "11.00"),
    ]


def test_null_and_duplicate_keys_are_reported(spark, given):
    entries = make_records(
        "batch_id sale_id", (9, 1), (4, 1), (4, 2), (5, None), (6, 3)
    )
    result_df = primary_key_check(
        spark, given(sale_ledger=[{"sale_id": 3}], sale_batches=entries)
    )
    assert values(result_df) == [(None, 0, 1, 5), (1, 0, 2, 4), (3, 1, 1, 6)]


def simulate_sequential_commits(data_dir):
    _, ledger = run_sql(data_dir, "SELECT sale_id FROM sale_ledger")
    _, batches = run_sql(
        data_dir,
        "SELECT batch_id, list(sale_id) FROM (SELECT DISTINCT * FROM sale_batches)"
        " GROUP BY batch_id ORDER BY min(received_at), batch_id",
    )
    ledger_keys = {sale_id for (sale_id,) in ledger}
    committed_keys = set()
    outcomes = []
    for batch_id, keys in batches:
        violations = {
            "null_key": None in keys,
            "repeated_key": len(set(keys)) < len(keys),
            "ledger_key": ledger_keys.intersection(keys),
            "batch_key": committed_keys.intersection(keys),
        }
        outcome = next(
            (name for name, found in violations.items() if found), "committed"
        )
        committed_keys.update(keys if outcome == "committed" else ())
        outcomes.append((batch_id, len(keys), outcome))
    return sorted(outcomes), sorted(ledger_keys | committed_keys)


@pytest.mark.parametrize("awkward", [False, True])
def test_batch_commit_matches_sequential_commits(
    spark, medium_dir, given, out_dir, awkward
):
    data_dir = given(**generate_edge_case_tables(seed=2)) if awkward else medium_dir
    outcomes, sale_ids = simulate_sequential_commits(data_dir)
    assert len({outcome for *_, outcome in outcomes}) >= 4
    assert values(ordered_batch_commit(spark, data_dir, out_dir)) == outcomes
    assert values(stored(spark, out_dir, "committed_sales"), "sale_id") == [
        (n,) for n in sale_ids
    ]
    rejected_counts_df = (
        stored(spark, out_dir, "refused_entries").groupBy("batch_id", "outcome").count()
    )
    expected = [batch for batch in outcomes if batch[2] != "committed"]
    assert values(rejected_counts_df, "batch_id", "count", "outcome") == expected


def test_rejected_batch_does_not_block_later_batches(
    spark, given, out_dir, stop_before_publishing
):
    entries = make_records("batch_id sale_id", (1, 10), (2, 10), (2, 11), (3, 11))
    data_dir = given(sale_ledger=[], sale_batches=entries)
    stop_before_publishing(3)
    with pytest.raises(SimulatedJobFailure):
        ordered_batch_commit(spark, data_dir, out_dir)
    outcomes = values(ordered_batch_commit(spark, data_dir, out_dir))
    assert outcomes == [(1, 1, "committed"), (2, 2, "batch_key"), (3, 1, "committed")]
    assert stored(spark, out_dir, "committed_sales").count() == 2


def test_duplicate_sale_id_aborts_load(spark, given, out_dir):
    with pytest.raises(KeyViolationError):
        sales_load_and_report(
            spark, given(sale_ledger=make_records("sale_id", (1,), (1,))), out_dir
        )
    assert not Warehouse(spark, out_dir).table("sales").exists()


def test_counter_merge_is_incremental_and_idempotent(spark, given, out_dir):
    columns = "exec_id ts elapsed_us"
    data_dir = given(
        statement_counters=[], exec_log=make_records(columns, (-5, "2023-12-20", 10))
    )
    metric_columns = ("execution_count", "total_elapsed_us", "last_elapsed_us")
    assert values(
        execution_counters_merge(spark, data_dir, out_dir), *metric_columns
    ) == [(1, 10, 10)]
    duplicate = (-5, "2023-12-20", 10)
    late = (2, "2023-12-05", 200)
    new = (3, "2023-12-21", 3000)
    given(exec_log=make_records(columns, duplicate, late, new))
    for _ in range(2):
        assert values(
            execution_counters_merge(spark, data_dir, out_dir), *metric_columns
        ) == [(3, 3210, 3000)]


@pytest.mark.parametrize("stop_at", [None, 1, 2, 3, 4])
def test_merges_late_arriving_execution_with_lower_id(
    spark, given, out_dir, stop_before_publishing, stop_at
):
    data_dir = given(
        statement_counters=[],
        exec_log=make_records("exec_id elapsed_us", (1, 10), (3, 100)),
    )
    execution_counters_merge(spark, data_dir, out_dir, cuts=[])
    given(exec_log=make_records("exec_id elapsed_us", (2, 1000)))
    if stop_at:
        stop_before_publishing(stop_at)
        with pytest.raises(SimulatedJobFailure):
            execution_counters_merge(spark, data_dir, out_dir)
    merged_df = execution_counters_merge(spark, data_dir, out_dir, cuts=[])
    metrics = values(
        merged_df, "execution_count", "total_elapsed_us", "last_elapsed_us"
    )
    assert metrics == [(3, 1110, 100)]


def test_merged_counters_persist_across_log_rotation_and_cutoff_changes(
    spark, tmp_path, out_dir
):
    for exec_id, cutoffs in ((7, []), (5, ["2023-12-01"])):
        data_dir = write_tables(
            tmp_path / f"log{exec_id}",
            statement_counters=[],
            exec_log=[{"exec_id": exec_id}],
        )
        merged_df = execution_counters_merge(spark, data_dir, out_dir, cutoffs)
    assert values(merged_df, "execution_count") == [(2,)]


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_failed_run_preserves_previous_archive(
    spark, given, out_dir, stop_before_publishing, stop_at
):
    data_dir = given(order_header=[{"ship_date": "2023-01-02"}, {}])
    order_archive(spark, data_dir, out_dir)
    given(order_header=[{"sales_order_id": 3}])
    stop_before_publishing(stop_at)
    with pytest.raises(SimulatedJobFailure):
        order_archive(spark, data_dir, out_dir)
    assert values(stored(spark, out_dir, "order_archive"), "order_id") == [(1,), (2,)]
    assert values(order_archive(spark, data_dir, out_dir), "order_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_quarantined_line_moves_to_fact_table_when_header_arrives(
    spark, given, out_dir, stop_before_publishing
):
    header_columns = "sales_order_id order_date currency_rate_id"
    detail_columns = "detail_id sales_order_id line_total"
    large_amount = "900000000000000"
    data_dir = given(
        currency_rate=make_records("average_rate", (3,), (0,), ("0.0001",)),
        order_header=make_records(
            header_columns,
            (1, "2023-01-31", 1),
            (2, "2023-01-01", 2),
            (3, "2023-12-01", 3),
        ),
        order_detail=make_records(
            detail_columns,
            (1, 1, -2),
            (2, 1, None),
            (3, 2, 5),
            (4, 3, large_amount),
            (5, 4, 7),
        ),
    )
    assert values(
        order_fact_load(spark, data_dir, out_dir), "detail_id", "base_amount", "problem"
    ) == [
        (1, "-0.6666", None),
        (2, None, "no_total"),
        (3, None, "no_rate"),
        (4, f"{large_amount}0000.0000", None),
        (5, None, "no_header"),
    ]
    given(order_header=make_records(header_columns, (4, "2023-01-09", None)))
    given(order_detail=make_records(detail_columns, (0, 1, 9)))
    stop_before_publishing(4)
    with pytest.raises(SimulatedJobFailure):
        order_fact_load(spark, data_dir, out_dir, cuts=[])
    assert values(stored(spark, out_dir, "order_facts"), "detail_id") == [(1,), (4,)]
    assert order_fact_load(spark, data_dir, out_dir, cuts=[]).count() == 6
    january_df = Warehouse(spark, out_dir).table("order_facts").read([202301])
    assert values(january_df, "detail_id", "currency_code", "base_amount") == [
        (0, "ZKA", "3.0000"),
        (1, "ZKA", "-0.6666"),
        (5, "BASE", "7.0000"),
    ]
    assert values(stored(spark, out_dir, "quarantined_lines"), "detail_id") == [
        (2,),
        (3,),
    ]


def test_expired_and_late_executions_are_aggregated_exactly_once(
    spark, given, out_dir, stop_before_publishing
):
    def run_retention(as_of):
        history_df = exec_log_retention(spark, data_dir, out_dir, cuts=[], as_of=as_of)
        return values(history_df, "run_date", "tier", "runs", "total_elapsed_us")

    columns = "exec_id ts elapsed_us"
    expired = (5, "2023-12-02 23:59", 1)
    at_cutoff = (6, "2023-12-03", 10)
    recent = (7, "2023-12-09", 100)
    data_dir = given(
        exec_log=make_records(columns, expired, expired, at_cutoff, recent, recent)
    )
    assert run_retention("2023-12-10") == [
        ("2023-12-02", "summary", 1, 1),
        ("2023-12-03", "detail", 1, 10),
        ("2023-12-09", "detail", 1, 100),
    ]
    given(exec_log=make_records(columns, expired, (1, "2023-12-02", 1000)))
    stop_before_publishing(3)
    with pytest.raises(SimulatedJobFailure):
        run_retention("2023-12-11")
    assert run_retention("2023-12-11") == [
        ("2023-12-02", "summary", 2, 1001),
        ("2023-12-03", "summary", 1, 10),
        ("2023-12-09", "detail", 1, 100),
    ]
    assert values(stored(spark, out_dir, "log_detail"), "exec_id") == [(7,)]
