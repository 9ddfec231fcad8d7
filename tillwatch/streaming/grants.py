"""Track the current state of each statement's memory grant.

A late execution can fall anywhere in a statement's history and change its flip count, so fixed-size
state is not enough. The full history is therefore stored, clustered and summarized by day and
statement. In-order executions extend their daily summary incrementally. A late or duplicate one
causes that statement's day to be recomputed from history. The daily summaries of each changed
statement are then merged to derive its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.operators.ranges import RANGE_COLUMN, RangeBounds
from tillwatch.plans.memory.feedback import (
    MAX_FLIPS,
    to_segments,
    grant_state,
    select_grants,
    merge_segments,
)
from tillwatch.sources.executions import RUN_ORDER, STATEMENT_KEY, run_sort_key
from tillwatch.sources.growing import build_id_range_filter
from tillwatch.sources.scratch import persisted
from tillwatch.sources.stored import LoadId, Table
from tillwatch.streaming.runs import StreamRun

_STATEMENT_DAY_KEY = [*STATEMENT_KEY, "day_number"]
_CLUSTERING_COLUMNS = ["day_number", "sql_handle"]
_WEEK_BUCKET_EXPR = "pmod(day_number div 7, 4096)"


def stream_grant_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_flips: int = MAX_FLIPS,
    **options,
) -> DataFrame:
    """Maintain each statement's latest execution and grant state in `live_grant_states`.

    The states are the same as in `grant_audit`.
    """

    def compute_states(summaries: DataFrame) -> DataFrame:
        merged = merge_segments(
            summaries, Window.partitionBy(*STATEMENT_KEY).orderBy("day_number")
        )
        return merged.select(
            *STATEMENT_KEY, "exec_id", "grant_kb", grant_state(max_flips)
        )

    run = StreamRun(spark, "live_grant_states", data_dir, out_dir, **options)
    grants = select_grants(run.read("exec_log")).withColumn(
        "day_number", expr("unix_date(date(ts))")
    )
    history = run.table(
        "grant_history",
        grants.schema,
        partition=_WEEK_BUCKET_EXPR,
        sort_by=_CLUSTERING_COLUMNS,
    )
    empty_df = to_segments(history.read([]))
    daily_table = run.upsert_table(
        "grant_days", empty_df.schema, _STATEMENT_DAY_KEY, "sql_handle"
    )
    states = run.upsert_table(
        "live_grant_states",
        compute_states(empty_df).schema,
        STATEMENT_KEY,
        "sql_handle",
    )

    def write_batch(batch_df: DataFrame, load: LoadId) -> None:
        history.append(batch_df, load)
        # The first batch may be the entire backlog, and there is no earlier history to filter out.
        if load.number == 0:
            daily_table.upsert(_summarize_by_day(history.read()), load)
            states.upsert(compute_states(daily_table.read()), load)
            return
        earliest = batch_df.groupBy(*_STATEMENT_DAY_KEY).agg(
            F.min(run_sort_key()).alias("opening")
        )
        with persisted(earliest) as changed:
            existing = daily_table.read(changed).join(changed, _STATEMENT_DAY_KEY)
            is_late = col("opening") <= run_sort_key()
            with persisted(existing.withColumn("is_late", is_late)) as flagged:
                daily_table.upsert(
                    _update_daily_summaries(flagged.drop("opening"), batch_df, history),
                    load,
                )
            states.upsert(
                compute_states(daily_table.read(changed.select(*STATEMENT_KEY))), load
            )

    run.process(grants, write_batch, states.table)
    return states.read()


def _update_daily_summaries(
    existing: DataFrame, batch_df: DataFrame, history: Table
) -> DataFrame:
    """Return the updated segment for each statement and day in `batch_df`.

    Summaries flagged `is_late` in `existing` are recomputed from `history`.
    """
    late_keys = existing.filter("is_late").select(*_STATEMENT_DAY_KEY)
    in_order = batch_df.join(late_keys, _STATEMENT_DAY_KEY, "anti")
    new_segments = _summarize_by_day(
        in_order.unionByName(_read_execution_history(late_keys, history))
    )
    segments = existing.filter("not is_late").drop("is_late").unionByName(new_segments)
    return merge_segments(
        segments, Window.partitionBy(*_STATEMENT_DAY_KEY).orderBy(*RUN_ORDER)
    )


def _read_execution_history(keys_df: DataFrame, history: Table) -> DataFrame:
    """Read executions for the given (statement, day) keys, skipping most other Parquet pages."""
    days = (
        keys_df.selectExpr("day_number", f"{_WEEK_BUCKET_EXPR} as week")
        .distinct()
        .collect()
    )
    pruned_df = (
        history.read({day.week for day in days})
        .filter(col("day_number").isin([day.day_number for day in days]))
        .filter(build_id_range_filter(keys_df, "sql_handle"))
    )
    return prefilter_by_keys(pruned_df, keys_df, *_STATEMENT_DAY_KEY).join(
        keys_df, _STATEMENT_DAY_KEY, "semi"
    )


def _summarize_by_day(executions: DataFrame) -> DataFrame:
    """Summarize executions into one segment per statement and day."""
    ranges = RangeBounds.sample(executions, RUN_ORDER, _STATEMENT_DAY_KEY)
    per_range = merge_segments(
        to_segments(ranges.assign_dropping_copies(executions)), ranges.within
    )
    return merge_segments(per_range, ranges.across).drop(RANGE_COLUMN)
