"""Measures that can be aggregated incrementally, from raw rows or partial aggregates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr


class Measure(NamedTuple):
    """A row-level SQL expression (`value`) and its aggregate (`how`: 'sum', 'min' or 'max')."""

    name: str
    how: str
    value: str

    def of_row(self) -> Column:
        """Return the row-level expression, aliased to the measure name."""
        return expr(self.value).alias(self.name)

    def combined(self) -> Column:
        """Aggregate the existing measure column, preserving its name."""
        return call_function(self.how, self.name).alias(self.name)
