"""Integer arithmetic and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    greatest,
    lit,
    log1p,
    shiftright,
    when,
)

from tillwatch.functions import ColumnOrName, as_column

_LOW_BITS = 16


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Return the integer quotient, truncated toward zero, or null if the divisor is zero."""
    divisor = lit(divisor) if isinstance(divisor, int) else as_column(divisor)
    return call_function("div", as_column(dividend), when(divisor != 0, divisor))


def wide_sum(value: ColumnOrName) -> Column:
    """Sum a bigint column into an exact decimal, supporting up to 65,536 times the bigint range.

    The high and low bits are summed separately so that per-row arithmetic stays 64-bit.
    """
    value = as_column(value)
    high_sum = F.sum(shiftright(value, _LOW_BITS))
    low_sum = F.sum(value.bitwiseAND(2**_LOW_BITS - 1))
    return high_sum.cast("decimal(19,0)") * 2**_LOW_BITS + low_sum


def whole_mean(value: ColumnOrName) -> Column:
    """Return the mean of the non-null values, truncated toward zero, or null if there are none."""
    return integer_divide(wide_sum(value), count(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def log_size(value: ColumnOrName) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return log1p(greatest(as_column(value), lit(0)))
