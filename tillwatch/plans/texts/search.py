"""Search batch texts and extract the statements within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.named import SqlFunction
from tillwatch.functions.text import exact_statement, text_length
from tillwatch.plans.workload.reports import (
    MONITORING_QUERIES,
    PRICE_BAND_QUERIES,
    filter_texts,
)
from tillwatch.sources.executions import STATEMENT_KEY
from tillwatch.sources.inputs import read_table

BATCH_OF = SqlFunction(
    name="batch_of",
    parameters="handle bigint",
    returns="table(object_id bigint, batch_text string)",
    body="select object_id, batch_text from {texts} where sql_handle = handle",
)


def batches_matching(
    spark: SparkSession,
    data_dir: str,
    pattern: str = PRICE_BAND_QUERIES,
    case_sensitive: bool = False,
) -> DataFrame:
    """List batches whose text matches a `LIKE` pattern, case-insensitive by default."""
    texts = read_table(spark, data_dir, "statement_text")
    return filter_texts(texts, include=pattern, case_sensitive=case_sensitive)


def batches_not_matching(
    spark: SparkSession,
    data_dir: str,
    pattern: str = MONITORING_QUERIES,
    case_sensitive: bool = False,
) -> DataFrame:
    """List batches whose non-null text doesn't match a `LIKE` pattern, case-insensitive by default."""
    texts = read_table(spark, data_dir, "statement_text")
    return filter_texts(texts, exclude=pattern, case_sensitive=case_sensitive)


def batch_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's length in characters, counting trailing spaces separately as `padding`."""
    length = text_length("batch_text")
    return read_table(spark, data_dir, "statement_text").select(
        "sql_handle",
        length.alias("text_length"),
        (F.length("batch_text") - length).alias("padding"),
    )


def executed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each executed statement at its exact byte offsets, or null if the text is missing."""
    statements = (
        read_table(spark, data_dir, "exec_log").select(*STATEMENT_KEY).distinct()
    )
    text = exact_statement("batch_text", "start_offset", "end_offset")
    texts = read_table(spark, data_dir, "statement_text")
    return statements.join(texts, "sql_handle", "left").select(
        *STATEMENT_KEY, text.alias("statement")
    )


def polls_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateral join each poll to the table function `batch_of(handle)`, keeping unmatched polls."""
    BATCH_OF.define(spark, texts=read_table(spark, data_dir, "statement_text"))
    return spark.sql(
        """
        select counter_id, polled_at, sql_handle, object_id, batch_text
        from {polls} left join lateral batch_of(sql_handle)""",
        polls=read_table(spark, data_dir, "statement_counters"),
    )
