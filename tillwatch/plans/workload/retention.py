"""Tiered retention for the execution log: full detail for recent days, rollups for older ones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillwatch.functions.dates import TimestampLike, now
from tillwatch.functions.measures import Measure
from tillwatch.operators.copies import deduplicate_within_groups
from tillwatch.operators.periods import split_by_time
from tillwatch.sources.executions import STATEMENT_KEY
from tillwatch.sources.growing import open_seen_ids
from tillwatch.sources.inputs import read_table
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.stored import Warehouse, together

_STATEMENT_DAY_KEY = (*STATEMENT_KEY, "run_date")
_MEASURES = (
    Measure("runs", "sum", "1L"),
    Measure("total_elapsed_us", "sum", "elapsed_us"),
    Measure("total_cpu_us", "sum", "cpu_us"),
    Measure("total_reads", "sum", "logical_reads"),
    Measure("max_elapsed_us", "max", "elapsed_us"),
    Measure("max_grant_kb", "max", "grant_kb"),
    Measure("spills", "sum", "if(ideal_kb > grant_kb, 1L, 0L)"),
)


class LogHistory:
    """The `log_detail` and `log_summary` tables, each partitioned by epoch day."""

    def __init__(self, warehouse: Warehouse):
        self.detail = warehouse.table("log_detail", partition="unix_date(date(ts))")
        self.summary = warehouse.table("log_summary", partition="unix_date(run_date)")
        self._seen = open_seen_ids(warehouse, "log_history_seen", "exec_id")
        if not self.detail.exists():
            with together(self.detail, self.summary):
                self.detail.create(SCHEMAS["exec_log"])
                self.summary.create(
                    _aggregate_daily(_to_measures(self.detail.read())).schema
                )

    def load(self, log: DataFrame, retention_start: dt.date) -> None:
        """Atomically load new executions and roll up all days before `retention_start`.

        Only partitions that expire or receive late-arriving executions are read and rewritten.
        A day that has been rolled up is never written to the detail table again.
        """
        last_expired_day = (retention_start - dt.date(1970, 1, 1)).days - 1
        first_retained_day = max([last_expired_day, *self.summary.folder_counts()]) + 1
        new_executions = self._seen.unseen(log).withColumn(
            "day_number", expr("unix_date(date(ts))")
        )
        is_recent = col("day_number") >= first_retained_day
        late = deduplicate_within_groups(
            _to_measures(new_executions.filter(~is_recent)), STATEMENT_KEY, "exec_id"
        )
        expired_days = [
            day for day in self.detail.folder_counts() if day < first_retained_day
        ]
        expired = _to_measures(self.detail.read(expired_days))
        recent = (
            new_executions.filter(is_recent).distinct().hint("rebalance", "day_number")
        )
        with together(self.detail, self.summary, self._seen.table):
            self.summary.merge(
                _aggregate_daily(late.union(expired)),
                ["run_date", *STATEMENT_KEY],
                _aggregate_daily,
            )
            self.detail.compact(lambda df: df.limit(0), expired_days)
            self.detail.append(recent.drop("day_number"))
            self._seen.add(new_executions)

    def read(self) -> DataFrame:
        """Return the daily measures for each statement, labeled with their source `tier`."""
        tiers = {
            "summary": self.summary.read(),
            "detail": _aggregate_daily(_to_measures(self.detail.read())),
        }
        summary_df, detail_df = (
            df.withColumn("tier", lit(tier)) for tier, df in tiers.items()
        )
        measure_names = (measure.name for measure in _MEASURES)
        return summary_df.unionByName(detail_df).select(
            *_STATEMENT_DAY_KEY, "tier", *measure_names
        )


def _to_measures(runs: DataFrame) -> DataFrame:
    run_date = col("ts").cast("date").alias("run_date")
    return runs.select(
        "exec_id",
        *STATEMENT_KEY,
        run_date,
        *(measure.of_row() for measure in _MEASURES),
    )


def _aggregate_daily(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*_STATEMENT_DAY_KEY).agg(
        *(measure.combined() for measure in _MEASURES)
    )


def exec_log_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[TimestampLike] = ("2023-12-18",),
    as_of: TimestampLike | None = None,
    keep_days: int = 7,
) -> DataFrame:
    """Store log detail for the `keep_days` before `as_of` (default now), and roll up older days.

    Executions before each timestamp in `cuts` are loaded as of that timestamp, followed by the
    rest. Each is counted exactly once, even if it is reloaded or arrives after its day's rollup.
    """
    history = LogHistory(Warehouse(spark, out_dir))
    load_dates = [
        dt.datetime.fromisoformat(str(ts)).date() for ts in (*cuts, as_of or now(spark))
    ]
    for log, load_date in zip(
        split_by_time(read_table(spark, data_dir, "exec_log"), "ts", cuts), load_dates
    ):
        history.load(log, min(load_date, load_dates[-1]) - dt.timedelta(keep_days))
    return history.read()
