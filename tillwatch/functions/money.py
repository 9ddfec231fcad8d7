"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.functions.named import SqlFunction
from tillwatch.functions.numbers import wide_sum
from tillwatch.sources.schemas import AMOUNT_SUM, MONEY


def _division_sql(amount: str, rate: str, result_type: str = MONEY) -> str:
    """Build SQL that truncates a quotient to four decimal places, since a cast would round it.

    Typical amounts use 64-bit integer division in units of 0.0001. The fallback branch is about
    six times slower and subtracts the remainder first to avoid rounding.
    """
    return f"""
        case
            when {amount} is null or {rate} is null then null
            when {rate} = 0 then raise_error('cannot divide an amount by a zero rate')
            when abs({amount}) < 90000000000 and abs({rate}) < 90000000000 then
                cast((bigint({amount} * 100000000) div bigint({rate} * 10000)) * 0.0001 as {result_type})
            else coalesce(
                try_cast(({amount} * 10000 - {amount} * 10000 % {rate}) / {rate} * 0.0001
                    as {result_type}),
                raise_error('the converted amount is too large for {result_type}'))
        end"""


def _conversion_sql(amount: str, rate: str) -> str:
    return f"if({rate} is null, {amount}, {_division_sql(amount, rate)})"


def money_divide(amount: str, rate: str, result_type: str = MONEY) -> Column:
    """Divide two money columns, truncating toward zero to four decimal places: 2 / 3 is 0.6666.

    A zero rate or a quotient that overflows `result_type` fails the job, even without ANSI mode.
    """
    return expr(_division_sql(f"`{amount}`", f"`{rate}`", result_type))


def to_base_currency(amount: str, rate: str) -> Column:
    """Divide the amount by its exchange rate, or return it unchanged if the rate is null."""
    return expr(_conversion_sql(f"`{amount}`", f"`{rate}`"))


MONEY_DIVIDE = SqlFunction(
    name="money_divide",
    parameters=f"amount {MONEY}, rate {MONEY}",
    returns=MONEY,
    body=_division_sql("amount", "rate"),
)

CONVERT_CURRENCY = SqlFunction(
    name="convert_currency",
    parameters=f"amount {MONEY}, rate {MONEY}",
    returns=MONEY,
    body=_conversion_sql("amount", "rate"),
)


def scale_amount(amount: ColumnOrName, factor: ColumnOrName) -> Column:
    """Multiply an amount by a decimal factor, rounding half away from zero to four places."""
    return (as_column(amount) * as_column(factor)).cast(MONEY)


def sum_amounts(amount: ColumnOrName) -> Column:
    """The sum of a decimal(12,2) column, added up as whole cents, which is faster than decimals."""
    cents = (as_column(amount) * 100).cast("bigint")
    return (wide_sum(cents) * Decimal("0.01")).cast(AMOUNT_SUM)
