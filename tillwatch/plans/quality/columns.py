"""Column profiling with exact statistics."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    rpad,
    split_part,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, TimestampNTZType

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.sources.inputs import read_table


def column_statistics(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("order_header", "order_detail", "sale_ledger"),
) -> DataFrame:
    """Profile every column of the given tables: null count, distinct count, min, max and mode.

    Shows which filters are selective enough to benefit from clustering, and where skew distorts
    cardinality estimates. All statistics are exact, and column values are returned as strings.
    """
    profiles = {
        name: profile_columns(read_table(spark, data_dir, name)) for name in tables
    }
    labelled_profiles = (
        df.select(lit(name).alias("table_name"), "*") for name, df in profiles.items()
    )
    return functools.reduce(DataFrame.union, labelled_profiles)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, using a single scan with map-side aggregation."""
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns)
    value_counts = value_counts.agg(count("*").alias("_rows"))
    profiles = array(*(_profile_column(field, len(df.columns)) for field in df.schema))
    return value_counts.agg(profiles.alias("profiles")).select(inline("profiles"))


def _profile_column(field: StructField, num_columns: int) -> Column:
    """Build one column's statistics struct from the value counts of all `num_columns` columns."""
    value = col(field.name)
    frequency = when(value.isNotNull(), col("_rows"))
    row_count = call_function("div", sum_or_zero("_rows"), lit(num_columns))
    top_value = F.min(
        when(value.isNotNull(), struct(-frequency, value.alias("value")))
    )["value"]

    def cast_to_string(column: Column) -> Column:
        text = column.cast("string")
        if isinstance(field.dataType, TimestampNTZType):
            # Avoid `date_format`: it converts via the session time zone, which can have DST gaps.
            fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
            return concat(substring_index(text, ".", 1), lit("."), fraction)
        return text

    return struct(
        lit(field.name).alias("column_name"),
        row_count.alias("row_count"),
        (row_count - sum_or_zero(frequency)).alias("null_count"),
        count(value).alias("distinct_count"),
        cast_to_string(F.min(value)).alias("min_value"),
        cast_to_string(F.max(value)).alias("max_value"),
        cast_to_string(top_value).alias("top_value"),
        coalesce(F.max(frequency), lit(0)).alias("top_count"),
    )
