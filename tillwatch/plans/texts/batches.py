"""Pattern matching on full batch texts. Comments and literals are included in the search."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
)

from tillwatch.functions import ColumnOrName
from tillwatch.functions.numbers import sum_or_zero
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranges import RangeBounds
from tillwatch.sources.executions import executions_by
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage

_WHITESPACE = r"[ \t\r\n]"
# An unclosed clause yields no hints and ends the search, since no later clause can be closed either.
_HINT_CLAUSE = rf"(?i)use{_WHITESPACE}++hint{_WHITESPACE}*+\((?:([^)]*+)\)|[^)]*+)"
_HINT_NAME = r"'([A-Za-z0-9_]++)'"
_NAME_CHARACTER = r"[\p{L}\p{Nd}_.]"

CALLED_NAME = rf"(?<!{_NAME_CHARACTER})({_NAME_CHARACTER}++) *+\("


def aggregate_batch_costs(exec_log: DataFrame, measure: str) -> DataFrame:
    """Count `runs` and sum `measure` across all statements of each SQL handle."""
    return (
        executions_by(exec_log, ["sql_handle"], measure)
        .groupBy("sql_handle")
        .agg(count("*").alias("runs"), F.sum(measure).alias(measure))
    )


def fingerprint_sql(text: ColumnOrName) -> Column:
    """Lowercase a batch, collapse whitespace and replace each literal or literal list with `?`."""
    normalized = regexp_replace(text, r"'[^']*+'", "?")
    normalized = translate(normalized, string.ascii_uppercase, string.ascii_lowercase)
    normalized = regexp_replace(normalized, r"[0-9](?<![a-z0-9_][0-9])[0-9]*+", "?")
    normalized = trim(regexp_replace(normalized, f"{_WHITESPACE}++", " "))
    return regexp_replace(normalized, r"\?[?., ]*\?", "?")


def adhoc_text_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ad-hoc batches by fingerprint to report each query's total cost across literal values."""
    texts = read_table(spark, data_dir, "statement_text")
    fingerprints = texts.filter("object_id is null and batch_text is not null").select(
        "sql_handle", fingerprint_sql("batch_text").alias("shape")
    )
    costs = aggregate_batch_costs(read_table(spark, data_dir, "exec_log"), "elapsed_us")
    return (
        fingerprints.join(costs, "sql_handle", "left")
        .groupBy("shape")
        .agg(
            count("*").alias("batch_count"),
            F.min("sql_handle").alias("first_handle"),
            sum_or_zero("runs").alias("runs"),
            sum_or_zero("elapsed_us").alias("elapsed_us"),
        )
    )


def extract_hint_names(text: ColumnOrName) -> Column:
    """Extract the uppercased names from a batch's `USE HINT (...)` clauses, keeping duplicates."""
    clauses = array_join(regexp_extract_all(text, lit(_HINT_CLAUSE)), " ")
    uppercased = translate(clauses, string.ascii_lowercase, string.ascii_uppercase)
    return regexp_extract_all(uppercased, lit(_HINT_NAME))


def hint_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each optimizer hint's usage, with the runs and elapsed time of batches containing it."""
    hint_counts = (
        read_table(spark, data_dir, "statement_text")
        .select(
            "sql_handle", explode(extract_hint_names("batch_text")).alias("hint_name")
        )
        .groupBy("sql_handle", "hint_name")
        .count()
    )
    costs = aggregate_batch_costs(read_table(spark, data_dir, "exec_log"), "elapsed_us")
    return (
        hint_counts.join(costs, "sql_handle", "left")
        .groupBy("hint_name")
        .agg(
            F.sum("count").alias("mentions"),
            count("*").alias("batch_count"),
            sum_or_zero("runs").alias("runs"),
            sum_or_zero("elapsed_us").alias("elapsed_us"),
        )
    )


def fold_case(name: ColumnOrName) -> Column:
    """Lowercase a name and normalize the Greek final sigma to the standard sigma."""
    return replace(lower(name), lit("ς"), lit("σ"))


def called_names(texts: DataFrame) -> DataFrame:
    """Count occurrences per batch of each qualified `name` followed by an opening parenthesis."""
    identifier = explode(regexp_extract_all("batch_text", lit(CALLED_NAME)))
    return (
        texts.select("sql_handle", "object_id", identifier.alias("word"))
        .filter("contains(word, '.')")
        .groupBy("sql_handle", "object_id", fold_case("word").alias("name"))
        .agg(count("*").alias("call_sites"))
    )


def scalar_function_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batches that call each scalar function, and sum their runs and CPU time.

    This shows where inlining would help. Name matching is case-insensitive. A function's own
    definitions are excluded by subtracting their contribution from the total for its name, so
    even a function that most batches call is a single row in the join with the catalog.
    """
    measures = ("call_sites", "caller_count", "runs", "cpu_us")
    costs = aggregate_batch_costs(read_table(spark, data_dir, "exec_log"), "cpu_us")
    by_caller = (
        called_names(read_table(spark, data_dir, "statement_text"))
        .join(costs, "sql_handle", "left")
        .withColumn("caller_count", lit(1))
        .groupBy("name", "object_id")
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )
    by_caller = stage(by_caller, "function-calls")
    by_name = by_caller.groupBy("name").agg(
        *(F.sum(name).alias(f"all_{name}") for name in measures)
    )
    functions = (
        read_table(spark, data_dir, "catalog_objects")
        .filter("object_type = 'scalar_function'")
        .withColumn("name", fold_case(concat_ws(".", "schema_name", "object_name")))
    )
    return (
        lookup_join(
            functions,
            by_name,
            RangeBounds.sample(functions, ["object_id"], ["name"]),
            "left",
        )
        .join(by_caller, ["name", "object_id"], "left")
        .selectExpr(
            "object_id",
            "schema_name",
            "object_name",
            *(
                f"ifnull(all_{name}, 0) - ifnull({name}, 0) as {name}"
                for name in measures
            ),
        )
    )
