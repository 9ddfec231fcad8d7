"""Tests for the execution log, counter and batch text jobs. All SQL texts are synthetic."""

import random

import pytest

from tests.conftest import SimulatedJobFailure
from tests.support import make_records, run_sql, values
from tillwatch.plans.calls.dependencies import object_call_closure, unused_objects
from tillwatch.plans.calls.trees import call_tree_cost
from tillwatch.plans.memory.feedback import grant_audit
from tillwatch.plans.memory.peaks import concurrent_grant_peak
from tillwatch.plans.memory.sizing import spill_time_lost
from tillwatch.plans.texts.batches import (
    extract_hint_names,
    scalar_function_usage,
    fingerprint_sql,
)
from tillwatch.plans.texts.calls import uninlined_function_calls
from tillwatch.plans.texts.features import (
    feature_symptoms,
    function_inlining_report,
    hint_effect,
    upgrade_gain_by_feature,
)
from tillwatch.plans.texts.mentions import (
    parameterize_sql,
    predicate_columns,
    extract_table_references,
    referenced_columns,
)
from tillwatch.plans.texts.search import executed_statements
from tillwatch.plans.texts.tables import layout_advice, statement_table_usage
from tillwatch.plans.texts.upgrade import upgrade_review
from tillwatch.plans.workload.counters import cache_churn, counter_deltas
from tillwatch.plans.workload.reports import statement_report, statement_report_from_log
from tillwatch.plans.workload.statistics import execution_stats
from tillwatch.sources.stored import Warehouse

OBJECT_COLUMNS = "schema_name object_name object_type"


def texts(spark, *batch_texts):
    return spark.createDataFrame(list(enumerate(batch_texts)), "n int, text string")


def test_averages_truncate_and_last_values_may_be_null(spark, given):
    log = make_records(
        "exec_id elapsed_us grant_kb", (2, 2000, None), (1, 1999, 8), (1, 1999, 8)
    )
    stats = execution_stats(spark, given(exec_log=log))
    metrics = values(
        stats, "execution_count", "avg_elapsed_ms", "avg_grant_kb", "last_grant_kb"
    )
    assert metrics == [(2, 1, 8, None)]


def test_grant_audit_classifies_every_state(spark, given):
    constant_grants = make_records(
        "grant_kb ideal_kb used_kb", *[(1024, n, n) for n in (512, 512, 511)]
    )
    varying_grants = make_records(
        "grant_kb", *[(n,) for n in (2048, None, 2048, 1, 2, 1, 2, 2)]
    )
    audit = grant_audit(spark, given(exec_log=constant_grants + varying_grants))
    assert values(audit, "exec_id", "flips", "grant_state") == [
        (1, 0, "No: FirstExecution"),
        (2, 0, "No: Accurate Grant"),
        (3, 0, "Unadjusted"),
        (4, 0, "Yes: Adjusting"),
        (6, 0, "Yes: Stable"),
        (7, 1, "Yes: Adjusting"),
        (8, 2, "Yes: Adjusting"),
        (9, 3, "Yes: Adjusting"),
        (10, 4, "No: Feedback disabled"),
        (11, 4, "No: Feedback disabled"),
    ]


def test_grant_peaks_include_running_executions_and_exclude_just_ended_ones(
    spark, given
):
    minute_us = 60_000_000
    log = make_records(
        "ts elapsed_us grant_kb",
        ("2023-12-04 10:30", 150 * minute_us, 5),
        ("2023-12-04 12:10", 10 * minute_us, 3),
        ("2023-12-04 12:20", 10 * minute_us, 3),
        ("2023-12-04 15:00", 1, 1),
    )
    assert values(concurrent_grant_peak(spark, given(exec_log=log))) == [
        ("2023-12-04 10:00:00", 5, "2023-12-04 10:30:00", 1),
        ("2023-12-04 11:00:00", 5, "2023-12-04 11:00:00", 1),
        ("2023-12-04 12:00:00", 8, "2023-12-04 12:10:00", 2),
        ("2023-12-04 15:00:00", 1, "2023-12-04 15:00:00", 1),
    ]


def test_counters_reset_for_new_cache_entry(spark, given):
    polls = make_records(
        "creation_time polled_at execution_count",
        ("2023-11-01", "2023-11-02", 4),
        ("2023-11-01", "2023-11-02", 5),
        ("2023-11-01", "2023-11-04", 7),
        ("2023-11-03", "2023-11-04", 1),
    )
    deltas = counter_deltas(spark, given(statement_counters=polls))
    assert values(deltas, "counter_id", "executions") == [(2, 5), (3, 2), (4, 1)]


@pytest.mark.parametrize("report", [statement_report, statement_report_from_log])
def test_report_filters_are_optional(spark, given, report):
    handles = make_records("sql_handle", (1,), (2,), (3,))
    data_dir = given(
        statement_counters=handles,
        exec_log=handles,
        statement_text=make_records(
            "object_id batch_text", (1, "select a;"), (None, "SELECT b;")
        ),
        catalog_objects=[{"schema_name": "s", "object_name": "list_a"}],
    )

    def get_commands(**filters):
        result = report(
            spark, data_dir, **{"include": None, "exclude": None, **filters}
        )
        return values(result, "object_name", "command")

    assert get_commands() == [
        ("Ad-Hoc", None),
        ("Ad-Hoc", "SELECT b"),
        ("list_a", "select a"),
    ]
    assert get_commands(include="select _;", exclude="%A%") == [("Ad-Hoc", "SELECT b")]
    assert (
        get_commands(of_object=1)
        == get_commands(of_object="S.List_A")
        == [("list_a", "select a")]
    )


def test_call_tree_cost_and_transitive_closure(spark, given):
    data_dir = given(
        exec_log=make_records(
            "exec_id parent_exec_id sql_handle cpu_us",
            *[
                (1, 99, 1, 1),
                (2, 1, 2, 10),
                (3, 2, 3, 100),
                (3, 2, 3, 100),
                (4, 1, 9, 1000),
            ],
            *[(5, None, 1, 1), (6, 7, 3, 1), (7, 6, 3, 1)],
        ),
        statement_text=make_records("object_id", (10,), (20,), (30,)),
    )
    assert values(call_tree_cost(spark, data_dir)) == [(1, 1, 3, 2, 1, 1111, 4)]
    expected_closure = [(10, 20, 1), (10, 30, 2), (20, 30, 1), (30, 30, 1)]
    assert values(object_call_closure(spark, data_dir)) == expected_closure


def test_fingerprints_mask_literals_but_not_digits_in_identifiers(spark):
    cases = {
        " SELECT Tier1Cost, a_22\r\nFROM É WHERE x IN (1, 2.50,'it''s') ": (
            "select tier1cost, a_22 from É where x in (?)"
        ),
        "12ab é3 'open": "?ab é? 'open",
        "a" + ", 7" * 50_000: "a, ?",
    }
    fingerprints = texts(spark, *cases).select(fingerprint_sql("text")).collect()
    assert [fingerprint for (fingerprint,) in fingerprints] == list(cases.values())


def test_hints_are_extracted_from_closed_clauses_only(spark):
    text = "Use\tHint ('a_1', 'no good', 'A_1') 'b' /* use hint('c') */ usehint('d') use hint('e'"
    assert texts(spark, text).select(extract_hint_names("text")).first()[0] == [
        "A_1",
        "A_1",
        "C",
    ]


def test_function_usage_requires_exact_name_and_excludes_own_definition(spark, given):
    data_dir = given(
        catalog_objects=make_records(OBJECT_COLUMNS, ("s", "é", "scalar_function")),
        statement_text=make_records(
            "object_id batch_text",
            (None, "S.É (s.é(1)) " + "x" * 60_000 + " s.é("),
            (None, "xs.é(1) a.s.é(1) 𠀀s.é(1) s.e(1) s.é\t(1) s.é"),
            (1, "s.é(1)"),
        ),
        exec_log=make_records("sql_handle cpu_us", (1, 5), (1, 6), (3, 100)),
    )
    assert values(scalar_function_usage(spark, data_dir)) == [
        (1, "s", "é", 3, 1, 2, 11)
    ]


def test_extracts_table_references_from_common_statement_types(spark):
    cases = {
        "SELECT a FROM [x].[Cold 2] c JOIN @p p ON 1=1": {
            "x.cold 2 stored r",
            "@p variable r",
        },
        "select 'from a' /* from b */ from c -- join d": {"c stored r"},
        "insert into t (a) select a from u, v w, #z": {
            *("t stored w", "u stored r", "v stored r", "#z temporary r")
        },
        "update o set a = 1 from s.t as o with (nolock), b": {
            "s.t stored rw",
            "b stored r",
        },
        "delete from t where a is distinct from b": {"t stored w"},
        "with n (a) as (select a from t) select a into @v from n": {
            "t stored r",
            "@v variable w",
        },
        "select 1 from sys.x cross apply s.f(1)": {"sys.x system r", "s.f function r"},
        "merge t using (select 1 from u) s on 1=1 when matched then update set a=1": {
            *("t stored w", "u stored r")
        },
        "exec s.load_from 5": set(),
        f"select /*{'x' * 99_999}*/ {"'a', 1, " * 30_000} z from far": {"far stored r"},
    }
    parameterized_df = texts(spark, *cases).select(
        "text", parameterize_sql("text").alias("code")
    )
    actual = {text: set() for text in cases}
    for row in extract_table_references(parameterized_df).collect():
        access = "r" * row.is_read + "w" * row.is_written
        actual[row.text].add(f"{row.table_name} {row.table_kind} {access}")
    assert actual == cases


def test_long_texts_with_unclosed_brackets_are_fully_scanned(spark):
    unclosed_brackets_df = texts(spark, f"select {'[ ' * 100_000} from far")
    references_df = extract_table_references(
        unclosed_brackets_df.select(parameterize_sql("text").alias("code"))
    )
    assert values(references_df, "table_name") == [("far",)]
    unclosed_hints_df = texts(spark, "use hint ('a') " + "use hint ('b' " * 50_000)
    assert values(
        unclosed_hints_df.select(extract_hint_names("text").alias("hints"))
    ) == [(["A"],)]


def test_columns_resolve_to_their_source_table(spark):
    statements_df = texts(
        spark,
        "select Région, sum(v) as total from t where d >= '2023' and k in (1, 2) and j <> 3"
        " group by Région option (use hint ('x'), maxdop 2)",
        "select x.a, loose from u x join w on w.k = x.k where x.b between @low and 9 and w.c = -1",
    )
    references_df = extract_table_references(
        statements_df.select(parameterize_sql("text").alias("code"))
    )
    columns_df = references_df.withColumns(
        {"filtered": predicate_columns(), "used": referenced_columns()}
    )
    assert values(columns_df, "table_name", "filtered", "used") == [
        ("t", ["d", "k"], ["d", "j", "k", "région", "v"]),
        ("u", ["b"], ["a", "b", "k"]),
        ("w", ["c"], ["c", "k"]),
    ]


def test_spill_time_lost_scales_baseline_by_cpu_time(spark, given):
    log = make_records(
        "sql_handle ideal_kb grant_kb elapsed_us cpu_us",
        *[(1, 10, 10, 20, 10), (1, 99, 10, 500, 100), (1, None, 10, 9999, 1)],
        *[(2, 99, 10, 70, 7), (3, 10, 10, 5, 5)],
    )
    result = spill_time_lost(spark, given(exec_log=log))
    expected = [(1, 1, 1, 300), (2, 1, 0, None)]
    assert values(result, "sql_handle", "spills", "fits", "lost_us") == expected


def test_cache_churn_counts_only_first_entry_per_statement_as_new(spark, given):
    polls = make_records(
        "sql_handle creation_time polled_at execution_count",
        (1, "2023-11-01 08:00", "2023-11-01 12:00", 1),
        (1, "2023-11-01 08:00", "2023-11-01 18:00", 5),
        (1, "2023-11-01 19:00", "2023-11-02 00:00", 1),
        (1, "2023-11-02 09:00", "2023-11-02 12:00", 2),
        (2, "2023-11-02 09:00", "2023-11-02 12:00", 1),
    )
    churn = cache_churn(spark, given(statement_counters=polls))
    assert values(churn) == [("2023-11-01", 2, 1, 1, 6), ("2023-11-02", 2, 1, 1, 3)]


def test_table_usage_is_attributed_per_statement_in_batch(spark, given):
    first = "/*📦📦*/select a from t join @v v on 1=1;"
    second = "update t set a = 1"
    split_offset = len(first.encode("utf-16-le"))
    data_dir = given(
        statement_text=[{"batch_text": first + second}],
        exec_log=make_records(
            "exec_id start_offset end_offset logical_reads",
            *[
                (1, 0, split_offset, 10),
                (1, 0, split_offset, 10),
                (2, 0, split_offset, 20),
                (3, split_offset, -1, 7),
            ],
        ),
    )
    assert values(statement_table_usage(spark, data_dir)) == [
        ("@v", "variable", 1, 2, 2, 0, 30, 15.0),
        ("t", "stored", 2, 3, 2, 1, 37, 22.0),
    ]


def test_shared_reads_do_not_exceed_logged_reads(spark, medium_dir):
    usage = statement_table_usage(spark, medium_dir).collect()
    total_reads_sql = "SELECT sum(logical_reads) FROM (SELECT DISTINCT * FROM exec_log)"
    _, [(logged_reads,)] = run_sql(medium_dir, total_reads_sql)
    assert 0.7 * logged_reads < sum(row.shared_reads for row in usage) <= logged_reads
    assert {"stored", "variable"} <= {row.table_kind for row in usage}


def test_layout_advice_is_ranked_by_saved_reads(spark, given):
    data_dir = given(
        statement_text=make_records(
            "batch_text",
            ("select a, b, c from t where d = 5",),
            ("select a, sum(b) from t group by a",),
            ("update t set a = 1",),
            ("select * from @v where e = 1",),
        ),
        exec_log=make_records(
            "sql_handle logical_reads actual_rows",
            *[(1, 1000, 10), (2, 600, 100), (3, 5, 1), (4, 9999, 1)],
        ),
    )
    advice = layout_advice(spark, data_dir)
    assert values(
        advice, "place", "advice", "column_names", "saved_reads", "write_runs"
    ) == [
        (1, "filter_layout", "d", 996, 1),
        (2, "columnar_copy", "a, b", 300, 1),
    ]


def test_object_is_unused_only_if_none_of_its_batches_executed(spark, given):
    data_dir = given(
        catalog_objects=make_records(
            OBJECT_COLUMNS, *[("s", name, "procedure") for name in "abc"]
        ),
        statement_text=make_records("object_id", (1,), (1,), (2,), (None,)),
        exec_log=make_records("sql_handle", (2,), (4,)),
        statement_counters=make_records(
            "sql_handle polled_at", (3, "2023-11-02"), (3, "2023-11-09")
        ),
    )
    unused = values(
        unused_objects(spark, data_dir), "object_name", "text_count", "last_polled_at"
    )
    assert unused == [("b", 1, "2023-11-09 00:00:00"), ("c", 0, None)]


def test_symptoms_are_grouped_by_feature_and_compat_level(spark, given):
    underestimated_run = (1, 1, 140, 1, 100, 900, 100, 100, 300)
    data_dir = given(
        catalog_objects=[],
        statement_text=make_records(
            "batch_text",
            ("select a from t join @v v on 1=1 ORDER BY a",),
            ("exec p",),
            (None,),
        ),
        exec_log=make_records(
            "exec_id sql_handle compat_level est_rows actual_rows"
            " ideal_kb grant_kb used_kb logical_reads",
            *[
                underestimated_run,
                underestimated_run,
                (2, 1, 150, 90, 100, 400, 900, 400, 10),
            ],
            *[(3, 1, 150, 1, 0, None, None, None, 999), (4, 1, None, 1, 5, 9, 1, 1, 1)],
            *[(5, 2, 150, None, None, 0, 0, 0, 7), (6, 3, 150, 1, 5, 9, 1, 1, 1)],
        ),
    )
    before = (140, 1, 1, 1, 0, 1, 3.0, 0.01)
    after = (150, 1, 2, 0, 1, 0, 0.1, 0.01)
    assert values(feature_symptoms(spark, data_dir)) == [
        ("other", 150, 1, 1, 0, 0, 0, None, None),
        *[
            (feature, *row)
            for feature in ("sort", "table_variable")
            for row in (before, after)
        ],
    ]


def test_upgrade_gains_are_attributed_to_each_statement_feature(spark, given):
    durations = {1: (800, 100), 2: (100, 200), 3: (100, 100), 4: (100, 0), 9: (5, 1)}
    runs = [
        (handle, level, elapsed)
        for handle, pair in durations.items()
        for level, elapsed in zip((140, 150), pair)
    ]
    data_dir = given(
        catalog_objects=make_records(OBJECT_COLUMNS, ("s", "é", "scalar_function")),
        statement_text=make_records(
            "batch_text",
            ("select sum(s.é(a)) from t join @v v on 1=1",),
            ("SELECT max (a) FROM t ORDER  BY 1",),
            ("select 'order by' from s.rows(1)",),
            ("exec s.p",),
        ),
        exec_log=make_records("sql_handle compat_level elapsed_us", *runs),
    )
    gains = upgrade_gain_by_feature(spark, data_dir)
    assert values(
        gains, "feature", "statement_count", "faster", "slower", "elapsed_gain"
    ) == [
        ("aggregation", 2, 1, 1, pytest.approx(2)),
        ("other", 2, 0, 0, pytest.approx(1)),
        ("scalar_function", 1, 1, 0, pytest.approx(8)),
        ("sort", 1, 0, 1, pytest.approx(0.5)),
        ("table_variable", 1, 1, 0, pytest.approx(8)),
    ]


def test_hinted_statements_are_compared_with_unhinted_baseline(spark, given):
    data_dir = given(
        statement_text=make_records(
            "batch_text",
            ("select a from t where b = 1;",),
            (
                "SELECT a FROM t WHERE b = 22\nOPTION (USE HINT ('x', 'y', 'X'), maxdop 2);",
            ),
            ("select a from t where b = 'c' option (use hint('y'))",),
            ("select other from t option (use hint('x', 'z'))",),
            (None,),
        ),
        exec_log=make_records(
            "sql_handle elapsed_us", (1, 5), (1, 15), (2, 30), (3, 10), (4, 99), (5, 9)
        ),
    )
    assert values(hint_effect(spark, data_dir)) == [
        ("X", 1, 1, 2, 3.0),
        ("Y", 1, 2, 2, 2.0),
    ]


def test_inlining_report_lists_blockers(spark, given):
    blockers_by_body = {
        "/* while */ set @while = 'exec getdate()'; return xs.f(@return)": "",
        "declare @t table (a int); EXEC s.p; return GETDATE()": (
            "clock, table_variable, procedure_call"
        ),
        "if @p < 1 return 0; return [s].[F] (@p - 1)": "several_returns, recursion",
        "while 1 = 1 with n as (select 1 a) select @p = a from n; return @p": (
            "loop, named_subquery"
        ),
    }
    header = "create function s.f (@p int) returns int as begin"
    data_dir = given(
        catalog_objects=make_records(
            OBJECT_COLUMNS,
            ("s", "f", "scalar_function"),
            ("s", "gone", "scalar_function"),
            ("s", "p", "procedure"),
        ),
        statement_text=[
            {"object_id": 1, "batch_text": f"{header} {body} end"}
            for body in blockers_by_body
        ],
    )
    report = function_inlining_report(spark, data_dir)
    expected = [
        (handle, not blockers, blockers)
        for handle, blockers in enumerate(blockers_by_body.values(), start=1)
    ]
    assert values(report, "sql_handle", "is_inlineable", "blockers") == [
        (None,) * 3,
        *expected,
    ]


def test_inlining_report_shows_group_by_calls_and_requested_definition(spark, given):
    definition = "create function s.f (@p int) returns int as begin return @p end"
    data_dir = given(
        catalog_objects=make_records(
            OBJECT_COLUMNS, *[("s", name, "scalar_function") for name in "fg"]
        ),
        statement_text=make_records(
            "object_id batch_text",
            (1, definition),
            (2, "create function s.g () returns int as begin return 1 end"),
            (
                None,
                "select s.f(a), s.g() from t GROUP\nBY s.f(a), [s].[f](b) -- , s.f(c)",
            ),
        ),
    )
    full_report = function_inlining_report(spark, data_dir)
    assert values(full_report, "object_name", "group_by_calls") == [("f", 2), ("g", 0)]
    for name_or_id in ("S.F", 1):
        report = function_inlining_report(spark, data_dir, of_function=name_or_id)
        assert values(report, "is_inlineable", "definition") == [(True, definition)]


def test_executed_statements_match_utf16_byte_slices(spark, medium_dir):
    offsets_sql = (
        "SELECT DISTINCT sql_handle, start_offset, end_offset, batch_text FROM exec_log"
    )
    _, rows = run_sql(
        medium_dir, f"{offsets_sql} JOIN statement_text USING (sql_handle)"
    )
    expected = {
        (handle, start, end): text.encode("utf-16-le")[
            start : None if end == -1 else end
        ]
        for handle, start, end, text in rows
        if text is not None
    }
    statements = executed_statements(spark, medium_dir).dropna().collect()
    assert {
        row[:3]: row.statement.encode("utf-16-le") for row in statements
    } == expected
    assert any(max(row.statement) > "\uffff" for row in statements)


def test_bracketed_identifiers_have_no_length_limit(spark):
    name = f"7 {'long ' * 40}2"
    statement_df = texts(spark, f"select 1 from [{name}] where a = 5")
    parameterized_df = statement_df.select(parameterize_sql("text").alias("code"))
    assert values(extract_table_references(parameterized_df), "code", "table_name") == [
        (f"select ? from [{name}] where a = ?", name)
    ]


def test_layout_advice_ranks_expensive_point_lookups_first(spark, given):
    data_dir = given(
        statement_text=make_records(
            "batch_text",
            ("select a from big where id = 7",),
            ("select a from small where k = 1",),
        ),
        exec_log=make_records(
            "sql_handle logical_reads actual_rows",
            *[(1, 10**6, 1)] * 5,
            (2, 10, 1),
            (2, 2, 500),
        ),
    )
    columns = "place", "table_name", "column_names", "saved_reads"
    advice = values(layout_advice(spark, data_dir), *columns)
    assert advice == [(1, "big", "id", 4_999_980), (2, "small", "k", 6)]


def test_hint_baseline_excludes_hinted_runs_and_ignores_commented_hints(spark, given):
    elapsed_by_suffix = {
        "": 100,
        " option (use hint ('doubles'))": 200,
        " OPTION (MAXDOP 1)": 9900,
        " with (index(i), nolock)": 9900,
        " -- option (use hint ('commented'))": 100,
        " /* option (use hint ('commented')) */": 100,
    }
    data_dir = given(
        statement_text=[
            {"batch_text": f"select a from t{suffix}"} for suffix in elapsed_by_suffix
        ],
        exec_log=make_records(
            "sql_handle elapsed_us", *enumerate(elapsed_by_suffix.values(), start=1)
        ),
    )
    assert values(hint_effect(spark, data_dir)) == [("DOUBLES", 1, 1, 3, 2.0)]


def test_features_are_detected_from_catalog_and_table_references(spark, given):
    sql_by_feature = {
        "scalar_function": ["select [s].[f](a) from t", "select db.s.f(a) from t"],
        "table_variable": ["select a from t, @v"],
        "other": [
            "create table s.t (a int)",
            "create procedure s.p (@a int)",
            "select @a, @b",
        ],
    }
    statements = [
        (feature, text)
        for feature, examples in sql_by_feature.items()
        for text in examples
    ]
    durations = {"scalar_function": 2, "table_variable": 3, "other": 5}
    runs = [
        (handle, level, durations[feature] if level == 140 else 1)
        for handle, (feature, _) in enumerate(statements, start=1)
        for level in (140, 150)
    ]
    data_dir = given(
        catalog_objects=make_records(
            OBJECT_COLUMNS, ("s", "f", "scalar_function"), ("s", "p", "procedure")
        ),
        statement_text=[{"batch_text": text} for _, text in statements],
        exec_log=make_records("sql_handle compat_level elapsed_us", *runs),
    )
    counts = [
        (feature, len(sql_by_feature[feature])) for feature in sorted(sql_by_feature)
    ]
    symptoms = feature_symptoms(spark, data_dir).filter("compat_level = 140")
    assert values(symptoms, "feature", "statement_count") == counts
    columns = "feature", "statement_count", "elapsed_gain"
    gains = values(upgrade_gain_by_feature(spark, data_dir), *columns)
    assert gains == [
        (feature, count, pytest.approx(durations[feature])) for feature, count in counts
    ]


def test_calls_are_not_inlined_in_group_by_with_hint_or_at_old_compat_level(
    spark, given
):
    cases = {
        "select 1 from t group by abs(s.f(a)), s.f(b) order by s.f(b)": (
            3,
            2,
            False,
            3,
            111,
        ),
        "select [db].[S] . [f] (a), 's.f(b)', xs.f(c), s.p(d) /* s.f(e) */": (
            1,
            0,
            False,
            1,
            1,
        ),
        "select (select 1 from t group by a), s.f(1); select s.f(2)": (
            2,
            0,
            False,
            1,
            1,
        ),
        "group by t.[set], (select s.f(a) order by 1) having s.f(a) > 0": (
            2,
            1,
            False,
            3,
            111,
        ),
        "select s.f(a) option (USE  HINT('x', 'call_per_row'))": (1, 0, True, 3, 111),
        "select s.f(a) -- option (use hint('CALL_PER_ROW'))": (1, 0, False, 1, 1),
        "create function s.f (@p int) returns int as begin return s.f(1) end": (
            1,
            0,
            False,
            1,
            1,
        ),
        "alter function [s].[f] (@p int) returns int as begin return 1 end": None,
    }
    runs = [
        (handle, *run)
        for handle in range(1, 10)
        for run in ((140, 1), (150, 10), (None, 100))
    ]
    data_dir = given(
        catalog_objects=make_records(
            OBJECT_COLUMNS, ("s", "f", "scalar_function"), ("s", "p", "procedure")
        ),
        statement_text=[{"batch_text": text} for text in cases],
        exec_log=make_records("sql_handle compat_level cpu_us", *runs),
    )
    calls = uninlined_function_calls(spark, data_dir).drop(
        "start_offset", "end_offset", "object_id"
    )
    expected = [
        (handle, *metrics)
        for handle, metrics in enumerate(cases.values(), start=1)
        if metrics
    ]
    assert values(calls.drop("runs")) == expected


def test_regressed_statements_get_a_hint_for_each_new_feature(
    spark, given, out_dir, stop_before_publishing
):
    batch = "declare @t as TABLE (a int), @n int; select s.f(a) from @T order  by 1"
    start = 2 * batch.index("select")
    durations = {
        (1, start): ([1, 10, 11, 99], [15, 16, 16, 17]),
        (2, 0): ([2, 2], [4, 4]),
        (3, 0): ([10, 10], [15, 15]),
        (4, 0): ([1], [9, 9]),
        (9, 0): ([2, 2], [4, 5]),
    }
    runs = [
        (*statement_key, level, elapsed, elapsed if statement_key == (9, 0) else 8)
        for statement_key, samples_by_level in durations.items()
        for level, samples in zip((140, 150), samples_by_level)
        for elapsed in samples
    ]
    data_dir = given(
        catalog_objects=make_records(OBJECT_COLUMNS, ("s", "f", "scalar_function")),
        statement_text=make_records(
            "batch_text", (batch,), ("select @t, 'order by' -- s.f(1)",)
        ),
        exec_log=make_records(
            "sql_handle start_offset compat_level elapsed_us grant_kb", *runs
        ),
    )
    review = upgrade_review(spark, data_dir, out_dir, min_runs=2)
    assert values(review.drop("start_offset", "end_offset")) == [
        (1, "DISABLE_DEFERRED_COMPILATION_TV", 10, 16),
        (1, "DISABLE_TSQL_SCALAR_UDF_INLINING", 10, 16),
        (1, "DISALLOW_BATCH_MODE", 10, 16),
        (2, "NONE", 2, 4),
        (9, "DISABLE_ROW_MODE_MEMORY_GRANT_FEEDBACK", 2, 4),
    ]
    stop_before_publishing(3)
    with pytest.raises(SimulatedJobFailure):
        upgrade_review(spark, data_dir, out_dir, min_runs=4)
    tables = {
        name: table.read() for name, table in Warehouse(spark, out_dir).tables().items()
    }
    assert values(tables["upgrade_evidence"], "sql_handle") == [(1,), (2,), (3,), (9,)]
    assert values(tables["upgrade_untested"]) == [(4, 0, -1, 1, 2)]
    assert ("Ad-Hoc", batch[start // 2 :]) in values(
        tables["upgrade_regressions"], "object_name", "statement"
    )
