"""Soft-membership data mixing: fit per-document sampling rates to meet target token shares.

Targets apply to two dimensions at once. A document belongs to each *domain* with the probability
assigned by a classifier, and to exactly one `source`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import split_words, to_lists, to_structs
from tillwatch.llm.frames import make_text_udf, text_or_empty
from tillwatch.llm.mixing.domains import OTHER, DomainClassifier
from tillwatch.llm.mixing.rates import DescentHistory, expected_totals, fit_rates
from tillwatch.llm.mixing.sources import SourceTracker, create_source_tracker
from tillwatch.llm.tokens.encoding import Encoder
from tillwatch.sources.scratch import stage


@dataclass(frozen=True)
class TemperedWeights:
    """Weights proportional to group size raised to `power`: 1 preserves shares, 0 is uniform."""

    power: float


Weights = Mapping[str, float] | TemperedWeights


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with each group's available, target and expected token counts.

    Groups list the domains first, then the sources if they are weighted, with `OTHER` last.
    `groups`, `supply`, `targets` and `expected` collect one row per source to the driver on first
    access. For high-cardinality sources, query `sources.table` instead.
    """

    classifier: DomainClassifier
    source_weights: Weights | None
    sources: SourceTracker | None
    descent: DescentHistory
    profiles: DataFrame
    domain_supply: np.ndarray
    domain_targets: np.ndarray
    domain_expected: np.ndarray

    @property
    def groups(self) -> tuple[str, ...]:
        return *self.classifier.domains, *(row.group for row in self._source_rows)

    @property
    def supply(self) -> np.ndarray:
        return np.append(self.domain_supply, [row.supply for row in self._source_rows])

    @property
    def targets(self) -> np.ndarray:
        return np.append(self.domain_targets, [row.target for row in self._source_rows])

    @property
    def expected(self) -> np.ndarray:
        return np.append(
            self.domain_expected, [row.expected for row in self._source_rows]
        )

    def rates(self, seed: int = 0) -> DataFrame:
        """Return `doc_id`, `source`, `tokens`, `domains`, `rate` and `copies` per fitted document.

        `domains` lists each domain with its posterior. `copies` is the number of times `draw`
        emits the row.
        """
        domain_names = lit(list(self.classifier.domains)).alias("domain")
        rate_udf = _make_rate_udf(self.descent)
        rates_df = self._with_errors(self.profiles).withColumn(
            "rate", rate_udf("posterior", "errors")
        )
        return rates_df.select(
            "doc_id",
            "source",
            "tokens",
            arrays_zip(domain_names, "posterior").alias("domains"),
            "rate",
            _sample_copy_count(seed).alias("copies"),
        )

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Resample rows at their sampling rates and shuffle the result, preserving all columns.

        Fractional rates are stochastically rounded using a hash of the seed, id and text, so
        duplicate rows are treated alike and task retries are deterministic. With `TemperedWeights`,
        rows from a source not seen during fitting get a rate based only on their domains.
        """
        classifier = self.classifier
        history = self.descent

        def compute_rates(texts: pa.Array, errors: pa.Array) -> pa.Array:
            return pa.array(history.rates(classifier.posteriors(texts), errors))

        keyed_df = docs.select(
            struct("*").alias("row"),
            _row_key().alias("key"),
            _source_group(self.source_weights).alias("group"),
        )
        joined_df = self._with_errors(keyed_df).withColumn("text", col("row.text"))
        rates_df = joined_df.withColumn(
            "rate", make_text_udf(compute_rates, "double")(text_or_empty(), "errors")
        )
        exploded_df = rates_df.select(
            "row", "key", posexplode(array_repeat(lit(0), _sample_copy_count(seed)))
        )
        shuffle_key = xxhash64("pos", "key", lit(seed))
        return (
            exploded_df.repartition(shuffle_key)
            .sortWithinPartitions(shuffle_key)
            .select("row.*")
        )

    def _with_errors(self, df: DataFrame) -> DataFrame:
        if self.sources is None:
            return df.withColumn("errors", lit(None).cast("array<double>"))
        return self.sources.with_errors(df)

    @cached_property
    def _source_rows(self) -> list[Row]:
        rows = self.sources.table.drop("errors").collect() if self.sources else []
        return sorted(rows, key=lambda row: (row.group == OTHER, row.group))


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    encoder: Encoder,
    domain_weights: Weights,
    source_weights: Weights | None = None,
    size: float = 1.0,
    max_rate: float = math.inf,
    max_steps: int = 100,
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] for a mixture with `size` times the tokens of `docs`.

    Weights need not sum to 1, and omitted groups get zero weight. `TemperedWeights` gives every
    source its own target. Null sources and sources missing from explicit weights are grouped as
    `OTHER`. If the targets are infeasible, the result is the closest achievable fit; compare
    `expected` with `targets` to check.

    Tokens are counted without truncation. A null or empty text has no tokens, and its rate is based
    on the domain priors. Duplicate rows are counted separately, and null ids get no special
    handling. Empty input produces a mixture with zero totals. Additional columns other than
    `source` are ignored.
    """
    if size < 0 or max_rate < 0:
        raise ValueError("size and max_rate must not be negative")

    def profile_texts(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        token_counts = np.diff(encoder.encode(texts, words=words)[1])
        return to_structs(
            tokens=token_counts, posterior=to_lists(classifier.posteriors(texts, words))
        )

    profile_udf = make_text_udf(profile_texts, "tokens long, posterior array<double>")
    source = lit(None) if source_weights is None else col("source")
    profiled_docs = docs.select(
        "doc_id",
        source.cast("string").alias("source"),
        _row_key().alias("key"),
        profile_udf(text_or_empty()).alias("profile"),
    )
    profiles = stage(
        profiled_docs.select("doc_id", "source", "key", "profile.*"), "profiles"
    )
    profiles = profiles.withColumn("group", _source_group(source_weights))
    memberships = profiles.withColumnRenamed("posterior", "membership")

    supply, _ = expected_totals(
        memberships, DescentHistory(1.0, math.inf), len(classifier.domains)
    )
    token_budget = float(size * supply.sum())
    targets = token_budget * _compute_target_shares(
        domain_weights, classifier.domains, supply
    )
    sources, num_dimensions = None, 1
    if source_weights is not None:
        source_targets = _compute_source_targets(profiles, source_weights, token_budget)
        sources = create_source_tracker(profiles, source_targets, min(size, max_rate))
        num_dimensions = 2
    history, expected = fit_rates(
        memberships,
        DescentHistory(size, max_rate),
        supply,
        targets,
        num_dimensions,
        max_steps,
        tolerance,
        sources,
    )
    return Mixture(
        classifier,
        source_weights,
        sources,
        history,
        profiles,
        supply,
        targets,
        expected,
    )


def _source_group(weights: Weights | None) -> Column:
    if weights is None:
        return lit(OTHER)
    source = col("source").cast("string")
    group = (
        source
        if isinstance(weights, TemperedWeights)
        else when(source.isin(list(weights)), source)
    )
    return coalesce(group, lit(OTHER))


def _compute_source_targets(
    profiles: DataFrame, weights: Weights, token_budget: float
) -> DataFrame:
    """Return each source `group` with its token `supply` and its `target` out of `token_budget`."""
    supply = col("supply")
    supply_df = profiles.groupBy("group").agg(
        F.sum("tokens").cast("double").alias("supply")
    )
    if isinstance(weights, TemperedWeights):
        raw_weight = when(supply > 0, supply**weights.power).otherwise(0.0)
        share = raw_weight / (supply_df.agg(F.sum(raw_weight)).first()[0] or 1.0)
    else:
        groups = sorted({*weights, OTHER})
        share_table = pa.table(
            {"group": groups, "share": _normalize_weights(weights, groups)}
        )
        supply_df = (
            profiles.sparkSession.createDataFrame(share_table)
            .join(supply_df, "group", "left")
            .fillna(0)
        )
        share = col("share")
    return supply_df.select("group", supply, (share * token_budget).alias("target"))


def _compute_target_shares(
    weights: Weights, groups: Sequence[str], supply: np.ndarray
) -> np.ndarray:
    if isinstance(weights, TemperedWeights):
        raw_weights = np.where(supply > 0, supply**weights.power, 0)
        return raw_weights / raw_weights.sum() if raw_weights.any() else raw_weights
    return _normalize_weights(weights, groups)


def _normalize_weights(
    weights: Mapping[str, float], groups: Sequence[str]
) -> np.ndarray:
    raw_weights = np.array([weights.get(group, 0) for group in groups], float)
    if any(weight < 0 for weight in weights.values()) or not sum(weights.values()) > 0:
        raise ValueError("weights must not be negative, nor all zero")
    return raw_weights / sum(weights.values())


def _make_rate_udf(history: DescentHistory):
    def compute_rates(posterior, errors):
        posteriors = posterior.flatten().to_numpy().reshape(len(errors), -1)
        return pa.array(history.rates(posteriors, errors))

    return arrow_udf(compute_rates, "double")


def _row_key() -> Column:
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def _sample_copy_count(seed: int) -> Column:
    uniform = pmod(xxhash64(lit(seed), "key"), lit(1 << 32)) / (1 << 32)
    return floor(col("rate") + uniform).cast("int")
