"""Date and `timestamp_ntz` helpers. Only `now` depends on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, lit

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.functions.named import SqlFunction

TimestampLike = str | dt.date | dt.datetime

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"
_MICROSECOND = "interval '0.000001' second"

# The English month names, in calendar order.
_MONTH_NAMES = "January February March April May June July August September October November December"

MONTHS = SqlFunction(
    name="months",
    parameters="",
    returns="table(month_id int, month_name string)",
    body="select * from values "
    + ", ".join(
        f"({number}, '{name}')" for number, name in enumerate(_MONTH_NAMES.split(), 1)
    ),
)

INCLUSIVE_DAYS = SqlFunction(
    name="inclusive_days",
    parameters="first_moment timestamp_ntz, last_moment timestamp_ntz",
    returns="int",
    body="datediff(date(last_moment), date(first_moment)) + 1",
)


def months(spark: SparkSession) -> DataFrame:
    """Register the `months()` table function and return its twelve rows."""
    MONTHS.define(spark)
    return spark.sql(f"select * from {MONTHS.name}()")


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a `timestamp_ntz` literal, casting from a string to avoid time zone conversion."""
    return lit(str(value)).cast("timestamp_ntz")


def now(spark: SparkSession) -> str:
    """Return the session's local time, evaluated once so all actions in a run use one value."""
    return spark.sql("select string(localtimestamp())").first()[0]


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    return call_function("div", as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def subtract_days(timestamp: ColumnOrName, days: ColumnOrName) -> Column:
    """Subtract a possibly fractional number of 24-hour days from a timestamp."""
    micros = F.round(as_column(days) * DAY_US).cast("bigint")
    return as_column(timestamp) - expr(_MICROSECOND) * micros
