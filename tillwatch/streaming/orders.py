"""Streaming jobs for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tillwatch.operators.joins import fits_broadcast
from tillwatch.plans.currency.conversion import base_amount, with_rates
from tillwatch.plans.orders.bulk import (
    BULK_QUANTITY,
    HEADER_COLUMNS,
    bulk_lines,
    with_headers,
)
from tillwatch.session import get_parallelism
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import persisted
from tillwatch.sources.stored import LoadId, together
from tillwatch.streaming.runs import STREAM_SHUFFLE_PARTITIONS, StreamRun

_LINE_COLUMNS = ("detail_id", "order_qty", "sales_order_id")


def stream_converted_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain base-currency totals per order day and currency in `live_converted_totals`."""
    run = StreamRun(spark, "live_converted_totals", data_dir, out_dir, **options)
    rates = read_table(spark, data_dir, "currency_rate")
    num_partitions = get_parallelism(spark)
    if fits_broadcast(rates):
        rates = broadcast(rates)
        num_partitions = STREAM_SHUFFLE_PARTITIONS
    totals = (
        with_rates(run.read("order_header"), rates)
        .groupBy(col("order_date").cast("date").alias("order_day"), "currency_code")
        .agg(count("*").alias("order_count"), F.sum(base_amount()).alias("base_total"))
    )
    return run.maintain(totals, ["order_day", "currency_code"], num_partitions)


def stream_bulk_order_headers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    above: int = BULK_QUANTITY,
    **options,
) -> DataFrame:
    """Join bulk lines to their headers, in either arrival order, and append to `bulk_matches`.

    A stream-stream join without a watermark would retain every line indefinitely and send all lines
    of an order to one task. State is kept in `seen_headers` and `waiting_lines` instead, so matched
    lines are evicted and the batch join can split a heavily skewed order. Both tables are
    range-partitioned by order ID, and a micro-batch reads only the ranges covering its orders.
    """
    run = StreamRun(spark, "bulk_matches", data_dir, out_dir, **options)
    lines = bulk_lines(run.read("order_detail"), above).select(*_LINE_COLUMNS)
    headers = run.read("order_header").select(*HEADER_COLUMNS)
    events = lines.unionByName(headers, allowMissingColumns=True)
    seen_headers = run.table_by("seen_headers", headers.schema, "sales_order_id")
    waiting_lines = run.table_by("waiting_lines", lines.schema, "sales_order_id")
    matches = run.table("bulk_matches", events.schema)

    def write_batch(batch_df: DataFrame, load: LoadId) -> None:
        new_headers = batch_df.filter("detail_id is null").select(*HEADER_COLUMNS)
        new_lines = batch_df.filter("detail_id is not null").select(*_LINE_COLUMNS)

        def drop_matched_lines(waiting_df: DataFrame) -> DataFrame:
            return waiting_df.join(new_headers, "sales_order_id", "anti")

        with together(seen_headers.table, waiting_lines.table, matches):
            seen_headers.append(new_headers)
            late_matches = with_headers(waiting_lines.near(new_headers), new_headers)
            if affected_partitions := waiting_lines.partitions_of(late_matches):
                waiting_lines.table.compact(drop_matched_lines, affected_partitions)
            header_lookup = seen_headers.near(new_lines).withColumn(
                "is_matched", lit(True)
            )
            with persisted(with_headers(new_lines, header_lookup, "left")) as joined_df:
                waiting_lines.append(
                    joined_df.filter("is_matched is null").select(*_LINE_COLUMNS)
                )
                new_matches = joined_df.filter("is_matched").drop("is_matched")
                matches.append(new_matches.unionByName(late_matches), load)

    run.process(events, write_batch, matches)
    return matches.read()
