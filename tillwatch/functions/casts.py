"""Strict casts for raw values. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.sources.schemas import AMOUNT

EARLIEST_DATE = "1753-01-01"

_DATETIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?)?\z"
)


def try_date(text: ColumnOrName) -> Column:
    """Parse a `YYYY-MM-DD` date, allowing a valid time suffix and surrounding spaces."""
    trimmed = trim(text)
    is_valid = trimmed.rlike(_DATETIME_PATTERN) & (trimmed >= EARLIEST_DATE)
    return when(is_valid, trimmed.try_cast("date"))


def try_amount(value: ColumnOrName) -> Column:
    """Cast a finite double to an amount, rounding half away from zero to two decimal places.

    Rounding uses the double's string representation, so 1.005 becomes 1.01.
    """
    return as_column(value).try_cast(AMOUNT)
