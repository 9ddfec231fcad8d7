"""Per-source targets and errors for a data mixture, in NumPy arrays or a DataFrame by size."""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    expr,
    first,
    from_json,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    unhex,
)

from tillwatch.llm.frames import MIN_ROWS_PER_RANGE
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranges import RangeBounds
from tillwatch.sources.scratch import stage

FEW_SOURCES = 128


class StepMetrics(NamedTuple):
    """Metrics for one step: the largest change in a total relative to supply, and the loss delta."""

    move: float = 0.0
    loss: float = 0.0


class SourceTotals:
    """Per-source state for gradient descent over `profiles`, which has `group` and `key` columns.

    `table` has one row per `group`: its `supply` and `target` from `goals`, its current
    (`expected`) and previous (`earlier`) totals, and its `errors` from every step so far.
    """

    def __init__(self, profiles: DataFrame, goals: DataFrame, rate: float):
        self._ranges = RangeBounds.sample(
            profiles, ["key"], ["group"], MIN_ROWS_PER_RANGE
        )
        total = col("supply") * rate
        no_errors = array().cast("array<double>")
        initial_df = goals.withColumns(
            {"earlier": total, "expected": total, "errors": no_errors}
        )
        self.table = stage(initial_df, "sources")

    def with_errors(self, df: DataFrame) -> DataFrame:
        """Left join `errors` on `group`. Large groups are split by `key` to limit skew."""
        return lookup_join(
            df, self.table.select("group", "errors"), self._ranges, "left"
        )

    def begin_step(self, momentum: float, num_facets: int) -> None:
        """Append each source's error, which the next step uses to update its documents' rates."""
        total = col("expected")
        residual = total + momentum * (total - col("earlier")) - col("target")
        error = coalesce(try_divide(residual, "supply"), lit(0.0)) / num_facets
        self.table = self.table.withColumn("errors", array_append("errors", error))

    def end_step(self, subtotals: DataFrame) -> tuple[dict[int, float], StepMetrics]:
        """Sum `total` over rows keyed by either a source `group` or a domain `number`.

        Stores the source totals in `table`. Returns the domain totals and the source metrics.
        """
        state = self.table.selectExpr(
            "group", "supply", "target", "errors", "expected as earlier"
        )
        state_aggs = (
            first(name, ignorenulls=True).alias(name) for name in state.columns[1:]
        )
        grouped = subtotals.unionByName(state, allowMissingColumns=True).groupBy(
            "group", "number"
        )
        totals = grouped.agg(expr("ifnull(sum(total), 0D) as expected"), *state_aggs)
        totals = stage(totals, "sources")
        self.table = totals.filter("number is null").drop("number")

        total, previous, target = map(col, ["expected", "earlier", "target"])
        change = try_divide(F.abs(total - previous), "supply")
        loss = try_divide((total - target) ** 2 - (previous - target) ** 2, "supply")
        summaries = (
            totals.groupBy("number")
            .agg(F.sum(total), F.max(change), F.sum(loss))
            .collect()
        )
        stats = {
            number: [value or 0.0 for value in values] for number, *values in summaries
        }
        metrics = StepMetrics(*stats.pop(None, [])[1:])
        return {number: values[0] for number, values in stats.items()}, metrics


class SourceVectors:
    """Driver-side `SourceTotals` for a few sources. Each step is one query with no join or write.

    Each row of `goals` has a group's `name` (hex-encoded to preserve arbitrary bytes), `supply`
    and `target`.
    """

    def __init__(self, spark: SparkSession, goals: list[Row], rate: float):
        self._spark = spark
        self._names = [row.name for row in goals]
        self._supply = np.array([row.supply for row in goals], float)
        self._target = np.array([row.target for row in goals], float)
        self._earlier = self._expected = self._supply * rate
        self._errors = np.zeros((len(goals), 0))

    @property
    def table(self) -> DataFrame:
        columns = {
            "group": pa.array(self._names, pa.string()),
            "expected": self._expected,
            "supply": self._supply,
            "target": self._target,
            "errors": pa.array(self._errors.tolist(), pa.list_(pa.float64())),
            "earlier": self._earlier,
        }
        df = self._spark.createDataFrame(pa.table(columns))
        return df.withColumn("group", unhex("group").cast("string"))

    def with_errors(self, df: DataFrame) -> DataFrame:
        names = from_json(lit(json.dumps(self._names)), "array<string>")
        errors = from_json(
            lit(json.dumps(self._errors.tolist())), "array<array<double>>"
        )
        errors_by_name = map_from_arrays(names, errors)
        return df.withColumn("errors", try_element_at(errors_by_name, F.hex("group")))

    def begin_step(self, momentum: float, num_facets: int) -> None:
        residual = (
            self._expected + momentum * (self._expected - self._earlier) - self._target
        )
        self._errors = np.column_stack(
            [self._errors, self._per_supply(residual) / num_facets]
        )

    def end_step(self, subtotals: DataFrame) -> tuple[dict[int, float], StepMetrics]:
        rows = subtotals.groupBy(F.hex("group"), "number").agg(F.sum("total")).collect()
        by_source = {name: total for name, number, total in rows if number is None}
        by_domain = {number: total for _, number, total in rows if number is not None}
        prev = self._expected
        totals = np.array([by_source.get(name, 0.0) for name in self._names])
        self._earlier, self._expected = prev, totals

        change = self._per_supply(np.abs(totals - prev))
        loss = self._per_supply(
            (totals - self._target) ** 2 - (prev - self._target) ** 2
        )
        return by_domain, StepMetrics(change.max(initial=0.0), loss.sum())

    def _per_supply(self, amounts: np.ndarray) -> np.ndarray:
        return np.divide(
            amounts, self._supply, out=np.zeros(len(amounts)), where=self._supply > 0
        )


SourceTracker = SourceTotals | SourceVectors


def create_source_tracker(
    profiles: DataFrame, goals: DataFrame, rate: float
) -> SourceTracker:
    """Create a tracker that initializes every source in `goals` at the same `rate`.

    Each source keeps its own target, regardless of the number of sources.
    """
    encoded_goals = goals.select(F.hex("group").alias("name"), "supply", "target")
    first_rows = encoded_goals.orderBy("name").take(FEW_SOURCES + 1)
    if len(first_rows) > FEW_SOURCES:
        return SourceTotals(profiles, goals, rate)
    return SourceVectors(profiles.sparkSession, first_rows, rate)
