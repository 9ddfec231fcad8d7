"""Measure the effect of optimizer features and hints on the statements that can use them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode_outer,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    translate,
    when,
)

from tillwatch.functions.text import exact_statement
from tillwatch.operators.joins import lookup_join, prefilter_by_keys
from tillwatch.operators.ranges import RangeBounds
from tillwatch.plans.memory.sizing import is_oversized, is_spilling
from tillwatch.plans.texts.batches import CALLED_NAME
from tillwatch.plans.texts.calls import function_calls
from tillwatch.plans.texts.mentions import (
    AGGREGATION,
    NAMED_SUBQUERY,
    parameterize_sql,
    has_hints,
    has_table_variable,
    extract_used_hints,
)
from tillwatch.plans.workload.comparisons import (
    is_one_row_underestimate,
    level_comparison,
)
from tillwatch.plans.workload.reports import matches_object
from tillwatch.sources.executions import STATEMENT_KEY, executions_by
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage

# Constructs that prevent a scalar function from being inlined into its callers.
INLINING_BLOCKERS = {
    "switched_off": r"\binline ?= ?off\b",
    "clock": r"\b(?:get(?:utc)?date|sys(?:utc)?datetime|current_timestamp)\b",
    "table_variable": r"(?U)@\w++ (?:as )?table\b",
    "procedure_call": r"(?U)(?<![\w@.])exec(?:ute)?\b(?! as\b)",
    "loop": r"(?U)(?<![\w@.])(?:while|cursor|goto)\b",
    "named_subquery": NAMED_SUBQUERY,
    "several_returns": r"(?U)(?<![\w@])return\b.*(?<![\w@])return\b",
}


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose conditions are true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def _match_code_patterns(patterns: Mapping[str, str]) -> dict[str, Column]:
    return {name: col("code").rlike(pattern) for name, pattern in patterns.items()}


def _with_statement(statements: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `statement` text, dropping statements whose batch text is missing."""
    text = exact_statement("batch_text", "start_offset", "end_offset")
    with_text = statements.join(texts.filter("batch_text is not null"), "sql_handle")
    return with_text.select(*statements.columns, text.alias("statement"))


def _explode_features(
    spark: SparkSession, data_dir: str, statements: DataFrame
) -> DataFrame:
    """Return one row per statement and `feature` it uses, or one 'other' row if it uses none.

    Features are the constructs that the higher compatibility level optimizes differently.
    Statements whose text is missing are dropped.
    """
    texts = read_table(spark, data_dir, "statement_text")
    with_text = stage(_with_statement(statements, texts), "statements")
    calls = function_calls(
        with_text, "statement", read_table(spark, data_dir, "catalog_objects")
    )
    callers = calls.groupBy(*STATEMENT_KEY).agg(count("*").alias("calls"))
    features = {
        "sort": col("code").rlike(r"\border by\b"),
        "table_variable": has_table_variable(),
        "aggregation": col("code").rlike(AGGREGATION),
        "scalar_function": col("calls") > 0,
    }
    return (
        with_text.join(callers, list(STATEMENT_KEY), "left")
        .withColumn("code", parameterize_sql("statement"))
        .select(
            *statements.columns,
            explode_outer(matching_names(features)).alias("feature"),
        )
        .fillna("other", "feature")
    )


def feature_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the performance problems an upgrade should fix, per feature and compatibility level.

    Sorts are prone to spills and oversized memory grants, table variables to one-row estimates and
    the resulting reads, and aggregations and scalar functions to high CPU time per row. Per-row
    metrics only include executions that returned rows.
    """
    has_rows = col("actual_rows") > 0
    symptoms = {
        "spills": is_spilling(),
        "oversized": is_oversized(),
        "one_row_guesses": is_one_row_underestimate(),
    }
    measures = ("actual_rows", "cpu_us", "logical_reads")
    exec_log = read_table(spark, data_dir, "exec_log").filter(
        "compat_level is not null"
    )
    statements = (
        executions_by(
            exec_log.withColumns(symptoms),
            STATEMENT_KEY,
            "compat_level",
            *symptoms,
            *measures,
        )
        .groupBy(*STATEMENT_KEY, "compat_level")
        .agg(
            count("*").alias("runs"),
            *(count_if(name).alias(name) for name in symptoms),
            *(
                F.sum(when(has_rows, col(name).cast("double"))).alias(name)
                for name in measures
            ),
        )
    )
    return (
        _explode_features(spark, data_dir, statements)
        .groupBy("feature", "compat_level")
        .agg(
            count("*").alias("statement_count"),
            *(F.sum(name).alias(name) for name in ("runs", *symptoms)),
            (F.sum("logical_reads") / F.sum("actual_rows")).alias("reads_per_row"),
            (F.sum("cpu_us") / F.sum("actual_rows")).alias("cpu_us_per_row"),
        )
    )


def upgrade_gain_by_feature(
    spark: SparkSession, data_dir: str, threshold: float = 1.25
) -> DataFrame:
    """Report the performance gain per feature from raising the compatibility level.

    A statement counts under each feature it uses, or under 'other' if it uses none. Gains are
    geometric means over statements. `faster` and `slower` count the statements whose elapsed time
    changed by more than a factor of `threshold`.
    """
    gain_cols = ("elapsed_gain", "cpu_gain", "reads_gain")
    return (
        _explode_features(spark, data_dir, level_comparison(spark, data_dir))
        .groupBy("feature")
        .agg(
            count("*").alias("statement_count"),
            count_if(col("elapsed_gain") > threshold).alias("faster"),
            count_if(col("elapsed_gain") < 1 / threshold).alias("slower"),
            *(exp(avg(log(gain_col))).alias(gain_col) for gain_col in gain_cols),
        )
    )


def hint_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the statements that use each hint with unhinted runs of the same statements.

    Hints are the names listed in `USE HINT` outside comments. A run is unhinted only if it has no
    query or table hint of any kind. Statements match if they differ only in literals and hints.
    `elapsed_ratio` is the elapsed time of the hinted runs divided by the expected time of the same
    number of unhinted runs, so a value above 1 means the hinted runs are slower.
    """
    costs = (
        executions_by(
            read_table(spark, data_dir, "exec_log"), STATEMENT_KEY, "elapsed_us"
        )
        .groupBy(*STATEMENT_KEY)
        .agg(count("*").alias("runs"), expr("sum(double(elapsed_us)) as elapsed_us"))
    )
    query_costs = stage(
        _with_statement(costs, read_table(spark, data_dir, "statement_text"))
        .withColumns(
            {"code": parameterize_sql("statement"), "is_hinted": has_hints("statement")}
        )
        .withColumn("hint_name", explode_outer(extract_used_hints("statement")))
        .filter("hint_name is not null or not is_hinted")
        .groupBy("code", "hint_name")
        .agg(F.sum("runs").alias("runs"), F.sum("elapsed_us").alias("elapsed_us")),
        "hinted-forms",
    )
    baseline = query_costs.filter("hint_name is null").selectExpr(
        "code", "runs as plain_runs", "elapsed_us / runs as plain_mean_us"
    )
    return (
        query_costs.filter("hint_name is not null")
        .join(baseline, "code")
        .groupBy("hint_name")
        .agg(
            count("*").alias("form_count"),
            F.sum("runs").alias("hinted_runs"),
            F.sum("plain_runs").alias("plain_runs"),
            expr(
                "try_divide(sum(elapsed_us), sum(runs * plain_mean_us)) as elapsed_ratio"
            ),
        )
    )


def function_inlining_report(
    spark: SparkSession, data_dir: str, of_function: int | str | None = None
) -> DataFrame:
    """Report whether each scalar function definition is inlineable, and list any blockers.

    `of_function` selects one function by object ID or `schema.name`. `definition` holds the source
    text; the checks ignore its comments and literals. Functions whose text is missing are kept,
    with nulls. `group_by_calls` counts calls inside GROUP BY clauses across all batches, which
    aren't inlined even if the function is inlineable.
    """
    objects = read_table(spark, data_dir, "catalog_objects")
    functions = objects.filter("object_type = 'scalar_function'")
    if of_function is not None:
        functions = functions.filter(matches_object(of_function))
    batches = read_table(spark, data_dir, "statement_text")
    candidate_batches = batches.select("sql_handle", "batch_text").filter(
        "batch_text ilike '%group%'"
    )
    group_by_calls = (
        function_calls(candidate_batches, "batch_text", functions)
        .groupBy("object_id")
        .agg(F.sum("group_by_sites").alias("group_by_calls"))
    )
    functions = stage(functions.join(group_by_calls, "object_id", "left"), "functions")
    texts = prefilter_by_keys(
        batches.filter("object_id is not null"), functions, "object_id"
    )
    with_text = lookup_join(
        texts, functions, RangeBounds.sample(texts, ["sql_handle"], ["object_id"])
    )
    without_text = functions.join(
        texts.select("object_id").distinct(), "object_id", "left_anti"
    )
    qualified_name = lower(concat_ws(".", "schema_name", "object_name"))
    callees = regexp_extract_all(translate("code", "[]", ""), lit(CALLED_NAME))
    # The first occurrence of the name before a parenthesis is the function's header, not a call.
    is_recursive = size(F.filter(callees, lambda name: name == qualified_name)) > 1
    blockers = matching_names(
        {**_match_code_patterns(INLINING_BLOCKERS), "recursion": is_recursive}
    )
    return (
        with_text.unionByName(without_text, allowMissingColumns=True)
        .withColumn("code", parameterize_sql("batch_text"))
        .withColumn(
            "blockers", when(col("code").isNotNull(), array_join(blockers, ", "))
        )
        .selectExpr(
            "object_id",
            "schema_name",
            "object_name",
            "sql_handle",
            "blockers = '' as is_inlineable",
            "blockers",
            "ifnull(group_by_calls, 0) as group_by_calls",
            "batch_text as definition",
        )
    )
