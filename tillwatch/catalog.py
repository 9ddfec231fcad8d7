"""Register tables and SQL functions for ad hoc Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillwatch.functions.dates import INCLUSIVE_DAYS, MONTHS
from tillwatch.functions.money import CONVERT_CURRENCY, MONEY_DIVIDE
from tillwatch.plans.orders.price_bands import PRICE_BAND
from tillwatch.plans.orders.top_lines import LARGEST_LINES
from tillwatch.plans.texts.search import BATCH_OF
from tillwatch.sources.growing import read_current_rows
from tillwatch.sources.inputs import read_all_tables
from tillwatch.sources.stored import Warehouse


def register_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> None:
    """Create a temp view for each input and stored table, and register the SQL functions.

    The views reflect the tables at registration time. A table function is skipped if its source
    table is missing.
    """
    input_tables = read_all_tables(spark, data_dir)
    stored_tables = {} if out_dir is None else Warehouse(spark, out_dir).tables()
    for name, table in stored_tables.items():
        read_current_rows(table).createOrReplaceTempView(name)
    for name, df in input_tables.items():
        df.createOrReplaceTempView(name)

    for function in (CONVERT_CURRENCY, MONEY_DIVIDE, INCLUSIVE_DAYS, MONTHS):
        function.define(spark)
    if "order_detail" in input_tables:
        PRICE_BAND.define(spark, lines=input_tables["order_detail"])
        LARGEST_LINES.define(spark, lines=input_tables["order_detail"])
    if "statement_text" in input_tables:
        BATCH_OF.define(spark, texts=input_tables["statement_text"])
