"""Per-table workload statistics and storage layout recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    expr,
    size,
    when,
)

from tillwatch.functions.measures import Measure
from tillwatch.functions.numbers import sum_or_zero
from tillwatch.functions.text import exact_statement
from tillwatch.operators.ordered import sort_with_rank
from tillwatch.plans.texts.mentions import (
    AGGREGATION,
    parameterize_sql,
    predicate_columns,
    extract_table_references,
    referenced_columns,
)
from tillwatch.session import get_parallelism
from tillwatch.sources.executions import STATEMENT_KEY, executions_by
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage

_SELECT_STAR = r"(?:select|distinct|top \(?\?\)?|[.,]) ?\*"

# With a suitable layout, an execution reads a few pages for the seek, then only the matching rows.
_PAGES_PER_SEEK = 3
_ROWS_PER_PAGE = 100
_NEEDED_READS = (
    f"{_PAGES_PER_SEEK} + ceil(if(actual_rows < 0, 0, actual_rows) / {_ROWS_PER_PAGE})"
)

_COSTS = (
    Measure("runs", "sum", "1L"),
    Measure("logical_reads", "sum", "logical_reads"),
    Measure("needless_reads", "sum", f"greatest(logical_reads - ({_NEEDED_READS}), 0)"),
)


def aggregate_table_references(exec_log: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per parameterized query and referenced table, with the query's total costs.

    Statements that differ only in their literals are grouped first, so each query is searched once.
    The log doesn't record which table a page came from, so `shared_reads` splits the reads evenly.
    """
    costs = (
        executions_by(exec_log, STATEMENT_KEY, "logical_reads", "actual_rows")
        .select(*STATEMENT_KEY, *(cost.of_row() for cost in _COSTS))
        .groupBy(*STATEMENT_KEY)
        .agg(*(cost.combined() for cost in _COSTS))
    )
    code = parameterize_sql(exact_statement("batch_text", "start_offset", "end_offset"))
    query_costs = (
        costs.join(texts.filter("batch_text is not null"), "sql_handle")
        .groupBy(code.alias("code"))
        .agg(count("*").alias("statement_count"), *(cost.combined() for cost in _COSTS))
    )
    # Regex matching costs far more than the data size suggests, so repartition to use all cores.
    table_refs = extract_table_references(
        query_costs.repartition(get_parallelism(exec_log.sparkSession))
    )
    return table_refs.selectExpr("*", "logical_reads / table_count as shared_reads")


def statement_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute executions and reads to the tables that statements read or write.

    `table_kind` distinguishes stored tables, table variables, temporary tables, table functions and
    system views. `logical_reads` counts a statement's reads in full for each of its tables, while
    `shared_reads` splits them evenly and is therefore additive across tables.
    """
    exec_log = read_table(spark, data_dir, "exec_log")
    return (
        aggregate_table_references(
            exec_log, read_table(spark, data_dir, "statement_text")
        )
        .groupBy("table_name", "table_kind")
        .agg(
            F.sum("statement_count").alias("statement_count"),
            F.sum("runs").alias("runs"),
            sum_or_zero(when(col("is_read"), col("runs"))).alias("read_runs"),
            sum_or_zero(when(col("is_written"), col("runs"))).alias("write_runs"),
            F.sum("logical_reads").alias("logical_reads"),
            F.round(F.sum("shared_reads"), 2).alias("shared_reads"),
        )
    )


def layout_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the filter layouts and columnar copies that would save the most reads.

    A 'filter_layout' on a column lets statements that filter on it read little more than the rows
    they return: three pages, plus one per hundred rows. A 'columnar_copy' lets aggregating
    statements skip the table's other known columns. Savings are estimated independently for each
    recommendation, and `write_runs` counts the writes that would have to maintain it. All
    recommendations are listed in descending order of savings, including those that save nothing.
    Ties share the same rank (`place`).
    """
    exec_log = read_table(spark, data_dir, "exec_log")
    code = col("code")
    is_scan = code.rlike(AGGREGATION) & ~code.rlike(_SELECT_STAR) & ~col("is_written")
    table_refs = stage(
        aggregate_table_references(
            exec_log, read_table(spark, data_dir, "statement_text")
        )
        .filter("table_kind = 'stored'")
        .withColumns(
            {
                "is_scan": is_scan,
                "filtered": predicate_columns(),
                "used": referenced_columns(),
            }
        )
        .drop("code"),
        "table-uses",
    )
    saved_reads_expr = """bigint(round(if(advice = 'filter_layout',
        needless_reads, logical_reads * (1 - width / table_width))))"""
    advice = (
        _build_layout_candidates(table_refs)
        .join(_table_profiles(table_refs), "table_name")
        .selectExpr(
            "table_name",
            "advice",
            "column_names",
            "statement_count",
            "runs",
            "bigint(round(logical_reads)) as logical_reads",
            f"{saved_reads_expr} as saved_reads",
            "write_runs",
        )
    )
    ranked = sort_with_rank(
        stage(advice, "advice"), -col("saved_reads"), "table_name", "place"
    )
    return ranked.select("place", *advice.columns)


def _build_layout_candidates(table_refs: DataFrame) -> DataFrame:
    """List candidate layouts and columnar copies, with the costs of the statements each would serve."""
    candidates_expr = """concat(
        transform(filtered, name -> struct('filter_layout' as advice, array(name) as names)),
        if(is_scan and size(used) > 0,
            array(struct('columnar_copy' as advice, used as names)), array()))"""
    return (
        table_refs.selectExpr("*", f"inline({candidates_expr})")
        .groupBy(
            "table_name",
            "advice",
            array_join("names", ", ").alias("column_names"),
            size("names").alias("width"),
        )
        .agg(
            F.sum("statement_count").alias("statement_count"),
            F.sum("runs").alias("runs"),
            F.sum("shared_reads").alias("logical_reads"),
            expr("sum(needless_reads / table_count) as needless_reads"),
        )
    )


def _table_profiles(table_refs: DataFrame) -> DataFrame:
    """Count each table's distinct referenced columns and the executions that write to it."""
    return (
        table_refs.selectExpr("*", "posexplode_outer(used) as (position, name)")
        .groupBy("table_name")
        .agg(
            count_distinct("name").alias("table_width"),
            expr(
                "sum(if(is_written and ifnull(position, 0) = 0, runs, 0)) as write_runs"
            ),
        )
    )
