"""Detect regressions after a compatibility level upgrade and suggest hints to mitigate them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    explode_outer,
    least,
    lit,
    regexp_extract_all,
)

from tillwatch.functions.text import statement_with_terminator
from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.operators.ordered import with_row_number
from tillwatch.operators.ranges import RangeBounds
from tillwatch.plans.texts.calls import WORD_CHARACTER, function_calls
from tillwatch.plans.texts.features import matching_names
from tillwatch.plans.texts.mentions import normalize_sql
from tillwatch.plans.workload.reports import with_object_names
from tillwatch.sources.executions import STATEMENT_KEY
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage
from tillwatch.sources.stored import Warehouse, together

_START = f"(?<!{WORD_CHARACTER})"
_END = f"(?!{WORD_CHARACTER})"
_VARIABLE = f"{_START}(@{WORD_CHARACTER}++)"
_TABLE_VARIABLE = f"{_VARIABLE} (?:as )?table{_END}"


def upgrade_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_runs: int = 5,
    slowdown: float = 1.5,
) -> DataFrame:
    """Find the statements that regressed at compatibility level 150 and suggest hints for each.

    A statement is tested if it ran at least `min_runs` times at each of levels 140 and 150. It has
    regressed if its median elapsed time grew by more than a factor of `slowdown`. A regressed
    statement gets one row per hint that disables a new feature it uses, or a single row with the
    hint 'NONE' if no hint applies.

    Atomically overwrites `upgrade_evidence`, `upgrade_untested` and `upgrade_regressions`.
    """
    warehouse = Warehouse(spark, out_dir)
    table_names = "upgrade_evidence", "upgrade_untested", "upgrade_regressions"
    tables = [warehouse.table(name) for name in table_names]
    evidence, untested, regressions = tables
    level_stats = stage(
        _aggregate_by_level(read_table(spark, data_dir, "exec_log")), "levels"
    )
    is_tested = least("runs_140", "runs_150") >= min_runs
    threshold_us = col("median_us_140").cast("decimal(19,0)") * Decimal(str(slowdown))
    with together(*tables):
        evidence.replace(level_stats.filter(is_tested))
        untested.replace(
            level_stats.filter(~is_tested).select(
                *STATEMENT_KEY, "runs_140", "runs_150"
            )
        )
        regressed = evidence.read().filter(col("median_us_150") > threshold_us)
        texts = read_table(spark, data_dir, "statement_text")
        objects = read_table(spark, data_dir, "catalog_objects")
        regressions.replace(_with_hints(regressed, texts, objects))
    return regressions.read().drop("object_name", "statement")


def _aggregate_by_level(exec_log: DataFrame) -> DataFrame:
    """Compute each statement's run count and lower median elapsed time at levels 140 and 150.

    `grant_moved` indicates whether its memory grant varied at level 150.
    """
    is_compared_level = F.expr("(compat_level in (140, 150)) is true")
    runs = exec_log.filter(is_compared_level)
    bounds = RangeBounds.sample(
        runs, ["elapsed_us", "exec_id"], [*STATEMENT_KEY, "compat_level"]
    )
    ranked = with_row_number(
        bounds.assign_dropping_copies(runs), bounds, "position", "runs"
    )
    agg_exprs = [
        expr
        for level in (140, 150)
        for expr in (
            f"count_if(compat_level = {level}) as runs_{level}",
            f"max(if(compat_level = {level} and position = (runs + 1) div 2, elapsed_us, null))"
            f" as median_us_{level}",
        )
    ]
    new_grant_expr = "if(compat_level = 150, grant_kb, null)"
    agg_exprs.append(
        f"ifnull(min({new_grant_expr}) < max({new_grant_expr}), false) as grant_moved"
    )
    all_runs = ranked.unionByName(
        exec_log.filter(~is_compared_level), allowMissingColumns=True
    )
    return all_runs.groupBy(*STATEMENT_KEY).agg(*map(F.expr, agg_exprs))


def _with_hints(
    statements: DataFrame, texts: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return one row per statement and applicable hint, with the object name and statement text."""
    table_variables = regexp_extract_all(
        normalize_sql("batch_text"), lit(_TABLE_VARIABLE)
    )
    with_text = stage(
        statements.join(
            prefilter_by_keys(texts, statements, "sql_handle"), "sql_handle", "left"
        )
        .withColumn(
            "statement",
            statement_with_terminator("batch_text", "start_offset", "end_offset"),
        )
        .withColumn("tables", table_variables)
        .drop("batch_text"),
        "regressed",
    )
    calls = function_calls(
        with_text.select(*STATEMENT_KEY, "statement"), "statement", objects
    )
    callers = calls.groupBy(*STATEMENT_KEY).agg(count("*").alias("calls"))
    variables = regexp_extract_all("code", lit(_VARIABLE))
    hint_conditions = {
        "DISABLE_ROW_MODE_MEMORY_GRANT_FEEDBACK": col("grant_moved"),
        "DISABLE_DEFERRED_COMPILATION_TV": arrays_overlap(variables, "tables"),
        "DISALLOW_BATCH_MODE": col("code").rlike(f"{_START}(?:group|order) by{_END}"),
        "DISABLE_TSQL_SCALAR_UDF_INLINING": col("calls") > 0,
    }
    return (
        with_object_names(with_text, prefilter_by_keys(objects, with_text, "object_id"))
        .join(callers, list(STATEMENT_KEY), "left")
        .withColumn("code", normalize_sql("statement"))
        .withColumn("hint_name", explode_outer(matching_names(hint_conditions)))
        .fillna("NONE", "hint_name")
        .select(
            *STATEMENT_KEY,
            "hint_name",
            "median_us_140",
            "median_us_150",
            "object_name",
            "statement",
        )
    )
