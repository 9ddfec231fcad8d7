"""Load order lines into a fact table in the base currency and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillwatch.functions.dates import TimestampLike
from tillwatch.functions.money import money_divide
from tillwatch.operators.periods import split_by_time
from tillwatch.plans.currency.conversion import with_rates
from tillwatch.plans.orders.bulk import with_headers
from tillwatch.sources.growing import AppendTable, id_range_partitioning, open_seen_ids
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import MONEY_SUM
from tillwatch.sources.scratch import stage
from tillwatch.sources.stored import Warehouse, together

_LINE_COLUMNS = ("detail_id", "sales_order_id", "product_id", "order_qty", "line_total")
_HEADER_EXPRS = (
    "sales_order_id",
    "date(order_date) as order_day",
    "account_number",
    "currency_rate_id",
)
_MONTH_EXPR = "year(order_day) * 100 + month(order_day)"
_QUARANTINE_REASON_EXPR = """case
    when order_day is null then 'no_header'
    when line_total is null then 'no_total'
    when currency_rate_id is not null and ifnull(average_rate, 0) <= 0 then 'no_rate' end"""


class OrderFacts:
    """Manages `order_facts` (partitioned by month, e.g. 202312) and `quarantined_lines`."""

    def __init__(self, warehouse: Warehouse):
        self.facts = warehouse.table("order_facts", partition=_MONTH_EXPR)
        self.quarantine = warehouse.table("quarantined_lines")
        header_table = warehouse.table(
            "fact_headers", **id_range_partitioning("sales_order_id")
        )
        self._headers = AppendTable(header_table, "sales_order_id")
        self._orders = open_seen_ids(warehouse, "fact_orders_seen", "sales_order_id")
        self._lines = open_seen_ids(warehouse, "fact_lines_seen", "detail_id")

    def load(self, lines: DataFrame, headers: DataFrame, rates: DataFrame) -> None:
        """Ingest new lines and headers and revalidate quarantined lines in one transaction."""
        new_headers = self._orders.unseen(headers.selectExpr(*_HEADER_EXPRS))
        pending = new_lines = self._lines.unseen(lines.select(*_LINE_COLUMNS))
        if self.quarantine.exists():
            pending = stage(
                pending.union(self.quarantine.read().select(*_LINE_COLUMNS)),
                "pending-lines",
            )
        index_tables = self._headers.table, self._orders.table, self._lines.table
        with together(self.facts, self.quarantine, *index_tables):
            self._headers.append(new_headers)
            fact_rows = stage(
                _build_fact_rows(pending, self._headers.near(pending), rates),
                "judged-lines",
            )
            valid = fact_rows.filter("problem is null").withColumn(
                "month", expr(_MONTH_EXPR)
            )
            self.facts.append(valid.hint("rebalance", "month").drop("month", "problem"))
            self.quarantine.replace(fact_rows.filter("problem is not null"))
            self._orders.add(new_headers)
            self._lines.add(new_lines)

    def read(self) -> DataFrame:
        """Return all loaded and quarantined lines. `problem` is null for fact table rows."""
        return self.facts.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )


def _build_fact_rows(
    lines: DataFrame, headers: DataFrame, rates: DataFrame
) -> DataFrame:
    base_amount = (
        when(col("problem").isNotNull(), None)
        .when(col("currency_rate_id").isNull(), col("line_total"))
        .otherwise(money_divide("line_total", "average_rate", MONEY_SUM))
    )
    return (
        with_headers(lines, with_rates(headers, rates), "left")
        .withColumn("problem", expr(_QUARANTINE_REASON_EXPR))
        .withColumn("base_amount", base_amount)
        .select(
            *_LINE_COLUMNS,
            "order_day",
            "account_number",
            "currency_code",
            "base_amount",
            "problem",
        )
    )


def order_fact_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[TimestampLike] = ("2023-12-01",),
) -> DataFrame:
    """Load each order line into `order_facts` once, holding it in `quarantined_lines` until valid.

    The first batch has all lines and the headers dated before the first cutoff. The remaining
    headers follow in one batch per period. A line's `problem` is its first failed check:
    'no_header', 'no_total' or 'no_rate'.
    """
    facts = OrderFacts(Warehouse(spark, out_dir))
    lines = read_table(spark, data_dir, "order_detail")
    for headers in split_by_time(
        read_table(spark, data_dir, "order_header"), "order_date", cuts
    ):
        facts.load(lines, headers, read_table(spark, data_dir, "currency_rate"))
        lines = lines.limit(0)
    return facts.read()
