"""Resource usage reports enriched with each statement's object name and SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower

from tillwatch.functions.numbers import integer_divide
from tillwatch.functions.text import command_text, matches_like, text_length
from tillwatch.operators.joins import lookup_join, prefilter_by_keys
from tillwatch.operators.ranges import RangeBounds
from tillwatch.plans.workload.statistics import (
    MEASURES,
    resource_columns,
    summarize_executions,
)
from tillwatch.sources.executions import STATEMENT_KEY
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage

AD_HOC = "Ad-Hoc"

# Default filters: include price band queries and exclude the queries that monitor them.
PRICE_BAND_QUERIES = "%where UnitPrice between%"
MONITORING_QUERIES = "%sys.dm_exec_query_stats%"


def with_object_names(texts: DataFrame, objects: DataFrame) -> DataFrame:
    """Add `object_name` from the catalog by `object_id`, defaulting to 'Ad-Hoc'."""
    return texts.join(objects, "object_id", "left").select(
        *texts.columns, coalesce("object_name", lit(AD_HOC)).alias("object_name")
    )


def filter_texts(
    texts: DataFrame,
    include: str | None = None,
    exclude: str | None = None,
    case_sensitive: bool = False,
) -> DataFrame:
    """Filter batches by the optional `LIKE` patterns. Either filter drops null texts."""
    if include is not None:
        texts = texts.filter(matches_like("batch_text", include, case_sensitive))
    if exclude is not None:
        texts = texts.filter(~matches_like("batch_text", exclude, case_sensitive))
    return texts


def matches_object(id_or_name: int | str) -> Column:
    """Return a predicate matching a catalog object by id or case-insensitive `schema.name`."""
    if isinstance(id_or_name, int):
        return col("object_id") == id_or_name
    return lower(concat_ws(".", "schema_name", "object_name")) == id_or_name.lower()


def get_object_texts(
    texts: DataFrame, objects: DataFrame, id_or_name: int | str
) -> DataFrame:
    """Return the batches that define an object. Lookup by id does not require a catalog entry."""
    if isinstance(id_or_name, int):
        return texts.filter(matches_object(id_or_name))
    matched = texts.join(
        objects.filter(matches_object(id_or_name)), "object_id", "left_semi"
    )
    return matched.select(*texts.columns)


def named_batches(
    spark: SparkSession,
    data_dir: str,
    include: str | None = None,
    exclude: str | None = None,
    of_object: int | str | None = None,
) -> DataFrame:
    """Return the batch texts with their object names, optionally filtered."""
    texts = filter_texts(
        read_table(spark, data_dir, "statement_text"), include, exclude
    )
    objects = read_table(spark, data_dir, "catalog_objects")
    if of_object is not None:
        texts = get_object_texts(texts, objects, of_object)
    return with_object_names(texts, objects)


def _prefilter_by_texts(df: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize `texts` once and, if it is small, push its handles down to the scan of `df`."""
    texts = stage(texts, "chosen-batches")
    return prefilter_by_keys(df, texts, "sql_handle"), texts


def _with_command(statements: DataFrame) -> DataFrame:
    """Add the statement text as `command` and fill null object names after a `named_batches` join."""
    command = command_text("batch_text", "start_offset", "end_offset")
    return statements.fillna(AD_HOC, "object_name").withColumn("command", command)


def statement_report(
    spark: SparkSession,
    data_dir: str,
    include: str | None = PRICE_BAND_QUERIES,
    exclude: str | None = MONITORING_QUERIES,
    of_object: int | str | None = None,
) -> DataFrame:
    """Report the memory, time and read counters for each poll of the matching statements.

    `include` and `exclude` are case-insensitive `LIKE` patterns for the batch text. `of_object` is
    an id or a `schema.name`. If all three are None, statements with missing text are included.
    """
    has_filters = (include, exclude, of_object) != (None, None, None)
    texts = named_batches(spark, data_dir, include, exclude, of_object)
    averages = {
        f"avg_{name}": integer_divide(f"total_{name}", "execution_count")
        for name in MEASURES
    }
    polls = read_table(spark, data_dir, "statement_counters").withColumns(averages)
    leading_columns = (
        "counter_id",
        "object_name",
        "command",
        "creation_time",
        "execution_count",
    )
    if has_filters:
        polls, texts = _prefilter_by_texts(polls, texts)
    ranges = RangeBounds.sample(polls, ["counter_id"], ["sql_handle"])
    joined = lookup_join(polls, texts, ranges, "inner" if has_filters else "left")
    return _with_command(joined).select(*leading_columns, *resource_columns())


def statement_report_from_log(
    spark: SparkSession,
    data_dir: str,
    include: str | None = PRICE_BAND_QUERIES,
    exclude: str | None = MONITORING_QUERIES,
    of_object: int | str | None = None,
) -> DataFrame:
    """Build the resource report directly from the log, with one row per matching statement.

    Takes the same filters as `statement_report`. If few batches match, their handles are pushed
    down to the log scan. Otherwise the whole log is aggregated before the join.
    """
    has_filters = (include, exclude, of_object) != (None, None, None)
    texts = named_batches(spark, data_dir, include, exclude, of_object)
    log = read_table(spark, data_dir, "exec_log")
    if has_filters:
        log, texts = _prefilter_by_texts(log, texts)
    statistics = summarize_executions(log)
    joined = statistics.join(texts, "sql_handle", "inner" if has_filters else "left")
    return _with_command(joined).select(
        *STATEMENT_KEY,
        "object_name",
        "command",
        *statistics.drop(*STATEMENT_KEY).columns,
    )


def statement_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each executed statement from its batch text, keeping those with missing text."""
    statements = (
        read_table(spark, data_dir, "exec_log").select(*STATEMENT_KEY).distinct()
    )
    texts = named_batches(spark, data_dir).withColumn(
        "text_length", text_length("batch_text")
    )
    commands = _with_command(statements.join(texts, "sql_handle", "left"))
    return commands.select(*STATEMENT_KEY, "object_name", "text_length", "command")
