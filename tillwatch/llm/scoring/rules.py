"""Sparse rule ensembles (Friedman and Popescu, 2008) that run as Spark column expressions."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from tillwatch.llm.scoring.lasso import (
    SparseFeature,
    fit_lasso,
    sigmoid,
    smoothed_log_odds,
)

_COMPARISONS = {">": operator.gt, "<=": operator.le}
_LEARNING_RATE = 0.3
_LEAF_PENALTY = 1.0
_MIN_GAIN = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Rule:
    """A conjunction of range conditions, each of the form `low < statistic <= high`."""

    bounds: tuple[tuple[str, float, float], ...] = ()

    def narrowed(
        self, name: str, low: float = -math.inf, high: float = math.inf
    ) -> Rule:
        bounds = {bound[0]: bound for bound in self.bounds}
        _, prev_low, prev_high = bounds.get(name, (name, low, high))
        bounds[name] = name, max(low, prev_low), min(high, prev_high)
        return Rule(tuple(sorted(bounds.values())))

    def holds(self, stats: Column) -> Column:
        conditions = (
            _COMPARISONS[op](stats[name], bound) for name, op, bound in self._tests()
        )
        return functools.reduce(operator.and_, conditions)

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {op} {bound:.4g}" for name, op, bound in self._tests()
        )

    def _tests(self) -> Iterator[tuple[str, str, float]]:
        for name, *bounds in self.bounds:
            comparisons = zip(_COMPARISONS, bounds)
            yield from (
                (name, op, bound) for op, bound in comparisons if math.isfinite(bound)
            )


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log-odds of label 1 are `bias` plus the weights of all matching rules."""

    bias: float
    weights: dict[Rule, float]

    def probability(self, stats: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct of statistics."""
        terms = [lit(self.bias)] + [
            when(rule.holds(stats), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        # Sum pairwise to keep the expression tree shallow.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join(
            [f"{self.bias:+.2f}", *(f"{w:+.2f} if {rule}" for rule, w in ranked)]
        )


def fit_rule_ensemble(
    stats: np.ndarray,
    stat_names: Sequence[str],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    penalty: float,
) -> RuleEnsemble:
    """Fit shallow gradient-boosted trees, turn node paths into rules, and select rules by lasso."""
    rng = np.random.default_rng(0)
    logits = np.full(len(labels), smoothed_log_odds(labels))
    candidates: dict[Rule, np.ndarray] = {}
    for _ in range(num_trees):
        sampled_columns = rng.permutation(len(stat_names))[
            : math.ceil(len(stat_names) / 2)
        ]
        probs = sigmoid(logits)
        tree = _Tree(
            {stat_names[i]: stats[:, i] for i in sampled_columns}, labels, probs
        )
        for rule, rows, step in tree.nodes(
            Rule(), np.arange(len(labels), dtype=np.int32), max_depth
        ):
            logits[rows] += _LEARNING_RATE * step
            if rule.bounds:
                candidates[rule] = rows
    ones = np.ones(len(labels))
    features = [SparseFeature(rows, ones[: len(rows)]) for rows in candidates.values()]
    bias, weights = fit_lasso(features, labels, penalty)
    return RuleEnsemble(
        bias, {rule: float(w) for rule, w in zip(candidates, weights) if w}
    )


class _Tree:
    """A regression tree fitted to the log loss gradient for one boosting round."""

    def __init__(
        self, columns: dict[str, np.ndarray], labels: np.ndarray, probs: np.ndarray
    ):
        self._columns = columns
        self._errors = labels - probs
        self._curvatures = probs * (1 - probs)

    def nodes(
        self, rule: Rule, rows: np.ndarray, depth: int
    ) -> Iterator[tuple[Rule, np.ndarray, float]]:
        """Yield each node's rule, row indices and Newton step in log-odds (zero for non-leaves)."""
        splits = [self._best_split(name, rows) for name in self._columns if depth]
        gain, name, threshold = max(splits, default=(0, "", 0))
        if gain < _MIN_GAIN:
            hessian = self._curvatures[rows].sum() + _LEAF_PENALTY
            yield rule, rows, self._errors[rows].sum() / hessian
            return
        yield rule, rows, 0.0
        is_left = self._columns[name][rows] <= threshold
        yield from self.nodes(
            rule.narrowed(name, high=threshold), rows[is_left], depth - 1
        )
        yield from self.nodes(
            rule.narrowed(name, low=threshold), rows[~is_left], depth - 1
        )

    def _best_split(self, name: str, rows: np.ndarray) -> tuple[float, str, float]:
        order = rows[np.argsort(self._columns[name][rows], kind="stable")]
        values = self._columns[name][order]
        splits = np.flatnonzero(values[:-1] < values[1:])
        splits = splits[
            (splits + 1 >= _MIN_LEAF_ROWS) & (splits + 1 <= len(rows) - _MIN_LEAF_ROWS)
        ]
        if not len(splits):
            return 0.0, name, 0.0
        cum_resid = np.cumsum(self._errors[order])
        cum_hess = np.cumsum(self._curvatures[order])

        def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
            return residual_sum**2 / (hessian_sum + _LEAF_PENALTY)

        scores = score_leaf(cum_resid[splits], cum_hess[splits])
        scores += score_leaf(
            cum_resid[-1] - cum_resid[splits], cum_hess[-1] - cum_hess[splits]
        )
        best_split = splits[scores.argmax()]
        gain = scores.max() - score_leaf(cum_resid[-1], cum_hess[-1])
        return float(gain), name, float(values[best_split] + values[best_split + 1]) / 2
