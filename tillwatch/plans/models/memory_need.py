"""Predict an execution's required memory from features available when it starts.

Each statement gets a log-log linear regression of required memory on estimated rows. Its slope and
residual variance are shrunk toward pooled estimates, which matters for statements with few
executions. Unseen statements fall back to a global regression. All fits use moments from a single
aggregation, so training takes one pass with no iterations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, tanh, when

from tillwatch.functions.dates import TimestampLike, timestamp_literal
from tillwatch.functions.numbers import log_size
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranges import RangeBounds
from tillwatch.plans.memory.sizing import is_spilling
from tillwatch.sources.executions import STATEMENT_KEY, executions, executions_by
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage

DEFAULT_CUT = "2023-12-25"

# Prior weights of the pooled estimates, in squared log rows (slope) and executions (variance).
_SLOPE_PRIOR = 0.5
_VARIANCE_PRIOR = 2
_MIN_VARIANCE = 1e-4
_MAX_LOG_KB = 44.0
# Scales a z-score so that the logistic function best approximates the normal CDF.
_LOGISTIC_SCALE = 1.702


def _log_estimate() -> Column:
    """Return ln(`est_rows`), or null if it is missing or at most 1 (the optimizer's default)."""
    return when(col("est_rows") > 1, F.log("est_rows"))


@dataclass(frozen=True)
class MemoryModel:
    """Required-memory model holding per-statement moments and pooled estimates."""

    statements: DataFrame
    pooled: dict[str, float]

    @classmethod
    def fit(cls, log: DataFrame) -> MemoryModel:
        """Fit the model on the executions in `log` with a non-null `ideal_kb`."""
        runs = executions_by(
            log.filter("ideal_kb is not null"), STATEMENT_KEY, "est_rows", "ideal_kb"
        )
        moment_exprs = (
            "count(*) as runs",
            "avg(y) as mean_y",
            "var_pop(y) * count(*) as scatter_y",
            "count(x) as pairs",
            "avg(x) as centre_x",
            "regr_avgy(y, x) as centre_y",
            "regr_sxx(y, x) as sxx",
            "regr_sxy(y, x) as sxy",
            "regr_syy(y, x) as syy",
        )
        samples = runs.withColumns({"x": _log_estimate(), "y": log_size("ideal_kb")})
        statements = stage(
            samples.groupBy(*STATEMENT_KEY).agg(*map(F.expr, moment_exprs)),
            "memory-model",
        )
        pooled_exprs = {
            "pooled_slope": "sum(sxy) / (sum(sxx) + 1)",
            "line_variance": (
                "try_divide(sum(syy) - pow(sum(sxy), 2) / (sum(sxx) + 1), sum(pairs) - count(sxx))"
            ),
            "mean_variance": "try_divide(sum(scatter_y), sum(runs - 1))",
            "common_slope": "regr_slope(centre_y, centre_x)",
            "common_x": "avg(centre_x)",
            "common_y": "avg(mean_y)",
            "common_variance": "var_pop(mean_y) * (1 - ifnull(regr_r2(centre_y, centre_x), 0))",
        }
        pooled = statements.filter("mean_y > 0").selectExpr(
            *(f"ifnull({expr}, 0D) as {name}" for name, expr in pooled_exprs.items())
        )
        return cls(statements, pooled.first().asDict())

    def predict(self, log: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return `exec_id`, `passthrough_columns`, `log_need` and `log_error` for each execution.

        `log_need` is the expected ln(1 + kilobytes), and `log_error` is its standard error.
        """
        runs = executions(log, *STATEMENT_KEY, "est_rows", *passthrough_columns)
        use_regression = "x is not null and pairs > 0"
        slope_expr = f"(sxy + {_SLOPE_PRIOR} * pooled_slope) / (sxx + {_SLOPE_PRIOR})"
        prediction_expr = f"""case
            when runs is null then common_y + ifnull(common_slope * (x - common_x), 0)
            when mean_y > 0 and {use_regression} then centre_y + slope * (x - centre_x)
            else mean_y end"""
        variance_expr = f"""case
            when runs is null then common_variance + line_variance
            when {use_regression} then (1 + 1 / pairs) / (pairs - 1 + {_VARIANCE_PRIOR})
                * (syy - 2 * slope * sxy + slope * slope * sxx + {_VARIANCE_PRIOR} * line_variance)
            else (1 + 1 / runs) / (runs - 1 + {_VARIANCE_PRIOR})
                * (scatter_y + {_VARIANCE_PRIOR} * mean_variance) end"""
        return (
            lookup_join(
                runs,
                self.statements,
                RangeBounds.sample(log, ["exec_id"], STATEMENT_KEY),
                "left",
            )
            .withColumns({name: lit(value) for name, value in self.pooled.items()})
            .withColumns({"x": _log_estimate(), "slope": F.expr(slope_expr)})
            .selectExpr(
                "exec_id",
                *passthrough_columns,
                f"least(greatest({prediction_expr}, 0), {_MAX_LOG_KB}) as log_need",
                f"sqrt(greatest(if(mean_y = 0, 0, {variance_expr}), {_MIN_VARIANCE})) as log_error",
            )
        )


def _train_and_hold_out(
    log: DataFrame, cut: TimestampLike
) -> tuple[MemoryModel, DataFrame]:
    is_training = col("ts") < timestamp_literal(cut)
    return MemoryModel.fit(log.filter(is_training)), log.filter(~is_training)


def memory_need_model(
    spark: SparkSession, data_dir: str, cut: TimestampLike = DEFAULT_CUT
) -> DataFrame:
    """Train on executions before `cut` and predict required memory for those at or after it."""
    model, holdout = _train_and_hold_out(read_table(spark, data_dir, "exec_log"), cut)
    scored = model.predict(holdout, "ideal_kb")
    return scored.selectExpr(
        "exec_id", "ideal_kb", "rint(expm1(log_need)) as predicted_kb"
    )


def spill_risk_model(
    spark: SparkSession, data_dir: str, cut: TimestampLike = DEFAULT_CUT
) -> DataFrame:
    """Estimate the spill probability of each execution at or after `cut`.

    This is the probability that required memory exceeds the grant under the predicted distribution.
    """
    log = read_table(spark, data_dir, "exec_log")
    model, holdout = _train_and_hold_out(
        log.dropna(subset=["ideal_kb", "grant_kb"]), cut
    )
    scored = model.predict(
        holdout.withColumn("spilled", is_spilling()), "grant_kb", "spilled"
    )
    # Continuity correction: required memory is in whole kilobytes, so add 0.5 KB to the grant.
    z_score = (col("log_need") - log_size(col("grant_kb") + 0.5)) / col("log_error")
    probability = (1 + tanh(z_score * (_LOGISTIC_SCALE / 2))) / 2
    return scored.select(
        "exec_id", "spilled", (rint(probability * 1e6) / 1e6).alias("spill_chance")
    )
