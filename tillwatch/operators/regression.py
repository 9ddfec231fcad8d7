"""Grouped ordinary least squares regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

# A feature is redundant if the other features explain all but this fraction of its variance, or if
# its variance is only rounding error relative to its squared mean.
_COLLINEARITY_TOLERANCE = 1e-11
_VARIANCE_TOLERANCE = 1e-24


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Fit each group, returning `row_count`, `intercept`, one coefficient per feature, and `rmse`.

    A single aggregation computes the means and covariances. The normal equations are then solved by
    Gaussian elimination in column expressions. Groups without a unique solution get nulls.
    """
    num_features = len(features)
    variables = [*features.values(), target]
    index_pairs = list(combinations_with_replacement(range(num_features + 1), 2))
    equations_df = (
        df.select(*keys, *(value.alias(f"v{i}") for i, value in enumerate(variables)))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            *(expr(f"avg(v{i}) as mean{i}") for i in range(num_features + 1)),
            *(expr(f"covar_pop(v{i}, v{j}) as c{i}_{j}") for i, j in index_pairs),
        )
        .selectExpr(
            "*",
            *(
                f"{_COLLINEARITY_TOLERANCE} * c{i}_{i} + {_VARIANCE_TOLERANCE} * mean{i} * mean{i} as floor{i}"
                for i in range(num_features)
            ),
        )
    )
    for step in range(num_features):
        pivot = f"if(c{step}_{step} > floor{step}, c{step}_{step}, null)"
        equations_df = equations_df.withColumns(
            {
                f"c{i}_{j}": expr(f"c{i}_{j} - c{step}_{i} * c{step}_{j} / {pivot}")
                for i, j in index_pairs
                if i > step
            }
        )
    residual_variance = f"c{num_features}_{num_features}"
    for i in reversed(range(num_features)):
        solved_terms = "".join(
            f" - c{i}_{j} * b{j}" for j in range(i + 1, num_features)
        )
        coefficient = f"if({residual_variance} is null, null, (c{i}_{num_features}{solved_terms}) / c{i}_{i})"
        equations_df = equations_df.withColumn(f"b{i}", expr(coefficient))
    return equations_df.selectExpr(
        *keys,
        "row_count",
        f"mean{num_features}{''.join(f' - b{i} * mean{i}' for i in range(num_features))} as intercept",
        *(f"b{i} as {name}" for i, name in enumerate(features)),
        f"sqrt(if({residual_variance} < 0, 0, {residual_variance})) as rmse",
    )
