"""Top-N and latest-record selection, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.session import get_parallelism


def get_top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the first `n` rows in sort order, with the row number in `place`.

    Each task's top rows are merged in a single task, so apply `prefilter_top_n` to large tables.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by))
    ).orderBy("place")


def prefilter_top_n(
    df: DataFrame, value: ColumnOrName, id_col: str, n: int
) -> DataFrame:
    """Filter out rows that cannot rank among the top `n` distinct ids by `value`.

    Ids are hashed into buckets. Each bucket's maximum belongs to a different id, so the `n`-th
    highest maximum is a safe lower bound, even with duplicate rows. Ties go to the lower id. If
    many rows tie at the bound, they are prefiltered by id in the same way.
    """
    value = as_column(value)
    bucket = pmod(xxhash64(id_col), lit(4 * n + 1))
    maxima_df = df.groupBy(bucket).agg(F.max(value).alias("top"))
    sorted_df = maxima_df.agg(sort_array(collect_list("top"), asc=False).alias("tops"))
    lower_bound, tie_probe = sorted_df.select(
        get("tops", n - 1), get("tops", 2 * n)
    ).first()
    if lower_bound is None:
        return df
    if lower_bound != tie_probe:
        return df.filter(value >= lower_bound)
    tied_df = prefilter_top_n(
        df.filter(value == lower_bound), bitwise_not(id_col), id_col, n
    )
    return df.filter(value > lower_bound).unionByName(tied_df)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first `n` rows of each group, with the row number in `place`."""
    return _limit_per_group(
        prefilter_top_n_per_group(df, keys, n, order_by), keys, n, order_by
    )


def prefilter_top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[Column]
) -> DataFrame:
    """Prefilter rows so that a window can find each group's top `n` without task skew.

    Spark applies the group limit in each task before the shuffle, but only up to a configured
    threshold. For larger `n`, this salts each group and applies the limit per salt bucket.
    """
    spark = df.sparkSession
    if n <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        return df
    salt = pmod(xxhash64(*df.columns), lit(get_parallelism(spark)))
    return _limit_per_group(df, [*keys, salt], n, order_by).select(df.columns)


def _limit_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], n: int, order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def latest_struct(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    """Aggregate to a struct of the latest row's `order_by` and `columns`, including nulls."""
    return F.max(struct(*order_by, *columns))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        latest_struct(order_by, value_cols).alias("_latest")
    )
    return latest_df.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )
