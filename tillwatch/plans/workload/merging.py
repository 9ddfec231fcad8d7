"""A table of per-statement counters, updated incrementally from the execution log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tillwatch.functions.dates import TimestampLike
from tillwatch.functions.measures import Measure
from tillwatch.operators.periods import split_by_time
from tillwatch.operators.top import latest_struct, get_latest_per_key
from tillwatch.plans.workload.counters import POLL_ORDER
from tillwatch.sources.executions import STATEMENT_KEY, executions_by
from tillwatch.sources.growing import SeenIds, open_seen_ids
from tillwatch.sources.inputs import read_table
from tillwatch.sources.stored import Table, Warehouse, together

_COUNTERS = (
    Measure("new_runs", "sum", "1L"),
    Measure("execution_count", "sum", "1L"),
    Measure("total_elapsed_us", "sum", "elapsed_us"),
    Measure("total_reads", "sum", "logical_reads"),
    Measure("min_elapsed_us", "min", "elapsed_us"),
    Measure("max_elapsed_us", "max", "elapsed_us"),
    Measure("max_grant_kb", "max", "grant_kb"),
)
_REPORT_COLUMNS = (
    *STATEMENT_KEY,
    *(counter.name for counter in _COUNTERS),
    "last_elapsed_us",
)


def get_initial_counters(counters: DataFrame) -> DataFrame:
    """Return each statement's latest poll in the target table's schema."""
    polls = counters.selectExpr("*", "0L as new_runs").select(
        *_REPORT_COLUMNS, *POLL_ORDER
    )
    return get_latest_per_key(polls, STATEMENT_KEY, POLL_ORDER).selectExpr(
        "* except (counter_id)",
        "cast(null as timestamp_ntz) as last_ts",
        "bigint(null) as last_exec_id",
    )


def merge_executions(table: Table, seen_ids: SeenIds, log: DataFrame) -> None:
    """Merge executions not yet in `seen_ids` into `table`, updating both tables atomically."""
    new_executions = seen_ids.unseen(log)
    with together(table, seen_ids.table):
        table.merge(
            _aggregate_new_executions(new_executions, table.read()),
            STATEMENT_KEY,
            _merge_counters,
        )
        seen_ids.add(new_executions)


def _aggregate_new_executions(log: DataFrame, stored_counters: DataFrame) -> DataFrame:
    """Aggregate the executions that started after their statement's poll into counters.

    Executions after the latest poll overall are pre-aggregated before the join. Only earlier ones
    keep their timestamp, for comparison with their own statement's poll time.
    """
    polls = stored_counters.select(
        *STATEMENT_KEY, col("polled_at").alias("counted_until")
    )
    last_poll_ts = lit(polls.agg(F.max("counted_until").cast("string")).first()[0])
    runs = executions_by(
        log, STATEMENT_KEY, "ts", "elapsed_us", "logical_reads", "grant_kb"
    ).select(
        *STATEMENT_KEY,
        *(counter.of_row() for counter in _COUNTERS),
        expr("cast(null as timestamp_ntz) as polled_at"),
        expr("ts as last_ts"),
        expr("exec_id as last_exec_id"),
        expr("elapsed_us as last_elapsed_us"),
        when(col("ts") <= last_poll_ts.cast("timestamp_ntz"), col("ts")).alias(
            "early_ts"
        ),
    )
    uncounted = (
        _merge_counters(runs, "early_ts")
        .join(polls, list(STATEMENT_KEY), "left")
        .filter("early_ts is null or counted_until is null or early_ts > counted_until")
    )
    return _merge_counters(uncounted)


def _merge_counters(counters: DataFrame, *further_keys: str) -> DataFrame:
    return (
        counters.groupBy(*STATEMENT_KEY, *further_keys)
        .agg(
            *(counter.combined() for counter in _COUNTERS),
            F.max("polled_at").alias("polled_at"),
            latest_struct(["last_ts", "last_exec_id"], ["last_elapsed_us"]).alias(
                "last"
            ),
        )
        .selectExpr("* except (last)", "last.*")
    )


def execution_counters_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[TimestampLike] = ("2023-12-18",),
) -> DataFrame:
    """Initialize `merged_counters` from the latest polls, then merge the log one period at a time.

    Merged execution ids are tracked in `merged_executions`. A rerun with any `cuts` therefore adds
    only new executions, however late they arrive, and the log can be rotated between runs.
    """
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("merged_counters")
    seen_ids = open_seen_ids(warehouse, "merged_executions", "exec_id")
    if not seen_ids.table.exists():
        table.replace(
            get_initial_counters(read_table(spark, data_dir, "statement_counters"))
        )
    for log in split_by_time(read_table(spark, data_dir, "exec_log"), "ts", cuts):
        merge_executions(table, seen_ids, log)
    return table.read().select(*_REPORT_COLUMNS)
