"""Split a DataFrame into consecutive time periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.dates import TimestampLike, timestamp_literal


def split_by_time(
    df: DataFrame, timestamp_col: str, cutoffs: Sequence[TimestampLike]
) -> list[DataFrame]:
    """Split `df` at each of the ascending `cutoffs`. Rows at a cutoff go to the later period."""
    periods = []
    for cutoff in cutoffs:
        periods.append(df.filter(col(timestamp_col) < timestamp_literal(cutoff)))
        df = df.filter(col(timestamp_col) >= timestamp_literal(cutoff))
    return [*periods, df]
