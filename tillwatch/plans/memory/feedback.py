"""Track memory grant feedback across consecutive executions of a statement.

A *change* is a grant that differs from the previous one, and a *flip* is a change that reverses
the direction of the previous change. Consecutive executions of a statement are summarized as a
*segment*, which has the columns of its last execution plus:

- `runs`, `flips`: its execution count and flip count
- `first_grant_kb`: the grant of its first execution
- `first_move`, `last_move`: the direction (1 or -1) of its first and last change, if any
- `just_changed`: whether its last execution is a change

A single execution is a segment, and adjacent segments can be merged. A long history can therefore
be processed in chunks, such as ranges in a batch job or days in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lag, last, lead, lit, when

from tillwatch.operators.ranges import (
    RANGE_COLUMN,
    RangeBounds,
    preceding_frame,
    running_frame,
)
from tillwatch.plans.memory.sizing import is_oversized, is_spilling
from tillwatch.sources.executions import RUN_ORDER, STATEMENT_KEY
from tillwatch.sources.inputs import read_table

MAX_FLIPS = 4


def select_grants(log: DataFrame) -> DataFrame:
    """Select rows with a grant, flagged `accurate` if at least half was used without spilling."""
    is_accurate = coalesce(~is_spilling() & ~is_oversized(), lit(False))
    grants = log.filter("grant_kb is not null")
    return grants.select(
        *STATEMENT_KEY, *RUN_ORDER, "grant_kb", is_accurate.alias("accurate")
    )


def to_segments(runs: DataFrame) -> DataFrame:
    """Convert each execution to a segment of length one."""
    return runs.selectExpr(
        "*",
        "1L as runs",
        "0L as flips",
        "grant_kb as first_grant_kb",
        "int(null) as first_move",
        "int(null) as last_move",
        "false as just_changed",
    )


def accumulate_segments(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Merge each segment with all preceding segments in the window."""

    def count_flip(previous: Column, current: Column) -> Column:
        return when(previous != current, 1).otherwise(0)

    grant = col("first_grant_kb")
    previous_grant = lag("grant_kb").over(window)
    boundary_move = col("_step")
    first_move = coalesce(boundary_move, "first_move")
    last_move = coalesce("last_move", boundary_move)
    previous_move = col("_earlier_move")
    flips = (
        col("flips")
        + count_flip(previous_move, first_move)
        + count_flip(boundary_move, col("first_move"))
    )
    return (
        segments.withColumn(
            "_step", when(grant > previous_grant, 1).when(grant < previous_grant, -1)
        )
        .withColumn(
            "_earlier_move",
            last(last_move, ignorenulls=True).over(preceding_frame(window)),
        )
        .withColumns(
            {
                "runs": F.sum("runs").over(running_frame(window)),
                "flips": F.sum(flips).over(running_frame(window)),
                "first_grant_kb": first("first_grant_kb").over(running_frame(window)),
                "first_move": first(first_move, ignorenulls=True).over(
                    running_frame(window)
                ),
                "last_move": coalesce(last_move, previous_move),
                "just_changed": expr("if(runs = 1, _step is not null, just_changed)"),
            }
        )
        .drop("_step", "_earlier_move")
    )


def merge_segments(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Merge all segments in each window partition into one."""
    flagged = segments.withColumn("_is_last", lead("runs").over(window).isNull())
    return accumulate_segments(flagged, window).filter("_is_last").drop("_is_last")


def grant_state(max_flips: int) -> Column:
    """Return the feedback state after a segment that starts at the statement's first execution."""
    return (
        when(col("runs") == 1, "No: FirstExecution")
        .when(col("flips") >= max_flips, "No: Feedback disabled")
        .when(col("just_changed"), "Yes: Adjusting")
        .when(col("last_move").isNotNull(), "Yes: Stable")
        .when(col("accurate"), "No: Accurate Grant")
        .otherwise("Unadjusted")
        .alias("grant_state")
    )


def grant_audit(
    spark: SparkSession, data_dir: str, max_flips: int = MAX_FLIPS
) -> DataFrame:
    """Label each execution that has a grant with its statement's feedback state at that time.

    The states, in order of precedence: first execution; feedback disabled (after `max_flips`
    flips); adjusting (on a change); stable (after an earlier change); accurate; unadjusted.

    To handle skew, very frequent statements are split across ranges. Each range receives its
    preceding history as one extra segment, which sorts before the range's own executions.
    """
    grants = select_grants(read_table(spark, data_dir, "exec_log"))
    ranges = RangeBounds.sample(grants, RUN_ORDER, STATEMENT_KEY)
    with_ranges = ranges.assign(grants)
    split_group_rows = ranges.assign_dropping_copies(with_ranges.filter(ranges.is_cut))
    per_range = merge_segments(to_segments(split_group_rows), ranges.within)
    history_segments = (
        accumulate_segments(per_range, ranges.across)
        .withColumns(
            {
                RANGE_COLUMN: lead(RANGE_COLUMN).over(ranges.across),
                "_is_history": lit(True),
            }
        )
        .filter(col(RANGE_COLUMN).isNotNull())
    )
    segments = to_segments(with_ranges).unionByName(
        history_segments, allowMissingColumns=True
    )
    return (
        accumulate_segments(ranges.assign_dropping_copies(segments), ranges.within)
        .filter("_is_history is null")
        .select("exec_id", *STATEMENT_KEY, "grant_kb", "flips", grant_state(max_flips))
    )
