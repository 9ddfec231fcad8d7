"""Bounded least squares for per-document sampling rates, by distributed projected gradient descent.

Document i has `tokens[i]` and belongs to group g with weight `membership[i, g]`, so the expected
total of g is the sum of `rate[i] * tokens[i] * membership[i, g]`. The rates minimize the sum over
groups of `(total - target) ** 2 / supply`, where a group's supply is its total at rate 1.

Scaled by the document's token count, the gradient for a rate is the dot product of its memberships
and a shared vector of group errors. Each step therefore needs only one small aggregation, and no
rate table is ever rewritten: any task can recompute a document's rate from its memberships and the
step history.

Sources are also groups, but their cardinality may be too high for a vector. Each document belongs
to exactly one source and receives only that source's errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.mixing.sources import StepMetrics, SourceTracker


@dataclass(frozen=True)
class DescentHistory:
    """The initial rate `start`, plus the momentum and group errors of each descent step."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(
        self, membership: np.ndarray, source_errors: pa.Array | None = None
    ) -> np.ndarray:
        """Replay the recorded steps to compute each document's sampling rate.

        `source_errors` lists, for each document, the error of its source at every step.
        """
        error_matrix = np.zeros((len(membership), len(self.steps)))
        if source_errors is not None:
            valid_rows = np.flatnonzero(source_errors.is_valid())
            error_matrix[valid_rows] = (
                source_errors.flatten()
                .to_numpy()
                .reshape(len(valid_rows), len(self.steps))
            )
        prev_rates = rates = np.full(
            len(membership), min(self.start, self.max_rate), float
        )
        for (momentum, errors), source_error in zip(self.steps, error_matrix.T):
            gradient = (membership * errors).sum(axis=1) + source_error
            unclipped = rates + momentum * (rates - prev_rates) - gradient
            prev_rates = rates
            rates = np.clip(unclipped, 0, self.max_rate)
        return rates


def expected_totals(
    profiles: DataFrame,
    history: DescentHistory,
    num_groups: int,
    sources: SourceTracker | None = None,
) -> tuple[np.ndarray, StepMetrics]:
    """Compute each group's expected token count from the `tokens` and `membership` array columns.

    If `sources` is given, also update its per-source totals and return its step metrics.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_groups)
        for batch in batches:
            errors = batch["errors"] if "errors" in batch.column_names else None
            membership = (
                batch["membership"].flatten().to_numpy().reshape(-1, num_groups)
            )
            expected_tokens = (
                history.rates(membership, errors) * batch["tokens"].to_numpy()
            )
            totals += expected_tokens @ membership
            if errors is not None:
                names = batch["group"].dictionary_encode()
                source_totals = np.bincount(names.indices.to_numpy(), expected_tokens)
                null_indices = pa.nulls(len(source_totals), pa.int64())
                yield pa.record_batch(
                    {
                        "group": names.dictionary,
                        "number": null_indices,
                        "total": source_totals,
                    }
                )
        names = pa.nulls(num_groups, pa.string())
        yield pa.record_batch(
            {"group": names, "number": np.arange(num_groups), "total": totals}
        )

    input_df = profiles.select("tokens", "membership")
    if sources:
        input_df = sources.with_errors(profiles).select(
            *input_df.columns, "group", "errors"
        )
    partial_totals = input_df.mapInArrow(
        aggregate_partition, "group string, number long, total double"
    )
    if sources:
        group_totals, metrics = sources.end_step(partial_totals)
    else:
        group_totals, metrics = (
            dict(partial_totals.groupBy("number").agg(F.sum("total")).collect()),
            StepMetrics(),
        )
    return (
        np.array([group_totals.get(index, 0.0) for index in range(num_groups)]),
        metrics,
    )


def fit_rates(
    profiles: DataFrame,
    initial: DescentHistory,
    supply: np.ndarray,
    targets: np.ndarray,
    num_dimensions: int,
    max_steps: int,
    tolerance: float,
    sources: SourceTracker | None = None,
) -> tuple[DescentHistory, np.ndarray]:
    """Run projected gradient descent and return the step history and expected totals.

    The fit converges when every total changes by less than `tolerance` times its supply.

    Each document's memberships sum to `num_dimensions`, which bounds the curvature and therefore
    sets the step size. Nesterov momentum restarts whenever the loss increases. If given, `sources`
    counts as one dimension and is updated at every step.
    """
    scale = np.divide(1, supply, out=np.zeros(len(supply)), where=supply > 0)
    history, steps_since_restart = initial, 0
    prev_totals = totals = supply * min(initial.start, initial.max_rate)
    for _ in range(max_steps):
        momentum = steps_since_restart / (steps_since_restart + 3)
        errors = (
            scale
            * (totals + momentum * (totals - prev_totals) - targets)
            / num_dimensions
        )
        history = replace(history, steps=(*history.steps, (momentum, errors)))
        if sources:
            sources.begin_step(momentum, num_dimensions)
        prev_totals = totals
        totals, metrics = expected_totals(profiles, history, len(supply), sources)
        within_tolerance = (
            max(metrics.move, *(scale * np.abs(totals - prev_totals))) < tolerance
        )
        if within_tolerance and not momentum:
            break
        loss_increased = (
            scale @ ((totals - targets) ** 2 - (prev_totals - targets) ** 2)
            + metrics.loss
            > 0
        )
        steps_since_restart = (
            0 if within_tolerance or loss_increased else steps_since_restart + 1
        )
    return history, totals
