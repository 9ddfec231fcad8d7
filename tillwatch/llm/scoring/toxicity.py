"""Toxicity scoring with weak supervision.

1. Build labeling functions (LFs) from the supplied lexicons and patterns, plus lexicons mined from
   any labelled documents.
2. Apply the LFs to every document. A generative label model uses the vote counts to estimate LF
   accuracies and correlations, and from those the probability that each document is toxic.
3. Train a linear classifier over terms and patterns on those probabilities. It uses more terms
   than the LFs do, so it can detect toxic documents that they all miss.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log, xxhash64

from tillwatch.llm.arrays import lengths_to_offsets, iter_text_chunks
from tillwatch.llm.frames import (
    bounded_sample,
    sample_labelled_texts,
    make_text_udf,
    text_or_empty,
)
from tillwatch.llm.scoring.label_model import LabelModel, fit_label_model
from tillwatch.llm.scoring.lasso import SparseFeature, fit_lasso, sigmoid
from tillwatch.llm.scoring.voters import (
    LEXICONS,
    MAX_LABELING_FUNCTIONS,
    PATTERNS,
    LabelingFunctions,
    count_terms,
)
from tillwatch.session import get_parallelism
from tillwatch.sources.scratch import stage

_MINING_PENALTY = 1.0
_MIN_LEXICON_WEIGHT = 0.5
_MIN_PRECISION = 0.4
_HIGH_PRECISION = 0.97
_CLASSIFIER_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the features of `voters`, and the label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    bias: float
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        lf_output = self.voters.examine(texts)
        rows, features, values = _to_sparse_entries(
            lf_output.field("features"), lf_output.field("values")
        )
        weighted_sums = np.bincount(rows, self.weights[features] * values, len(texts))
        return pa.array(sigmoid(self.bias + weighted_sums))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled: int = 20_000,
    max_training_rows: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model to `docs`, given `labels` (`doc_id`, `label`; 1 = toxic) for any subset.

    Terms are mined from at most `max_labelled` labelled documents, and all qualifying terms are
    kept. The label model uses the votes on all documents, aggregated into at most
    2 ** `MAX_LABELING_FUNCTIONS` vote patterns. The classifier is fitted to at most
    `max_training_rows` distinct texts, using the label model's probabilities as targets.

    Null ids and labels in `labels` are ignored. Texts are deduplicated so that a frequently
    repeated text can't inflate the weights of its harmless words. If `docs` is empty, the model
    scores nothing as toxic.
    """
    examples = sample_labelled_texts(docs, labels, max_labelled).groupBy("text")
    examples = stage(
        examples.agg(F.max("label").alias("label")), "examples", compression="zstd"
    )
    candidate_terms, learned_lexicons = _mine_terms(examples)
    terms = list(dict.fromkeys(itertools.chain(candidate_terms, *lexicons.values())))
    lfs = LabelingFunctions(terms, learned_lexicons, lexicons, patterns)

    votes_df = _apply_voters(docs.withColumn("label", lit(None).cast("double")), lfs)
    votes_df = stage(votes_df.dropDuplicates(["key"]), "votes")
    counts = (
        votes_df.union(_apply_voters(examples, lfs)).groupBy("votes", "label").count()
    )
    counts = counts.toArrow().sort_by([("votes", "ascending"), ("label", "ascending")])
    label_model = fit_label_model(
        _unpack_votes(counts), counts["count"].to_numpy(), _extract_labels(counts)
    )

    training_sample = bounded_sample(votes_df, col("key"), max_training_rows).toArrow()
    # Append a non-toxic row with no features so the bias is negative even if the sample is empty.
    targets = np.append(label_model.posterior(_unpack_votes(training_sample)), 0.0)
    features = _build_features(training_sample, lfs)
    bias, weights = fit_lasso(features, targets, _CLASSIFIER_PENALTY, positive=True)
    return ToxicityModel(lfs, label_model, bias, weights)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add or replace column `name` with the probability that each document is toxic.

    The score depends only on the full text, so duplicates get the same score. Null is treated as
    empty text, which gets the lowest score. Preserves all rows and other columns, and does not
    shuffle.
    """
    return docs.withColumn(name, make_text_udf(model.score, "double")(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `with_toxicity` score is below `threshold`, unchanged."""
    return docs.filter(
        make_text_udf(model.score, "double")(text_or_empty()) < threshold
    )


def _mine_terms(examples: DataFrame) -> tuple[list[str], dict[str, list[str]]]:
    """Return all terms associated with toxic examples, and lexicons of those the lasso selects.

    High-precision terms get a separate lexicon so the label model can give their LFs more weight.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span] for batch in batches for span in iter_text_chunks(batch["text"])
        ):
            yield from count_terms(
                chunk["text"], chunk["label"].to_numpy(), chunk["key"].to_numpy()
            )

    prior = examples.agg(
        expr("(ifnull(sum(label), 0) + 0.5) / (count(*) + 1D)")
    ).first()[0]
    toxic = col("toxic")
    non_toxic = col("texts") - col("toxic")
    precision = toxic / greatest("texts", lit(1))
    log_likelihood_ratio = toxic * log(precision / prior) + non_toxic * log(
        (1.001 - precision) / (1 - prior)
    )
    # Deduplicate terms matching the same toxic texts: prefer the fewest false positives, then the
    # most specific term.
    best_term_expr = (
        "min(struct(texts, endswith(term, '*'), -length(term), term)) as best"
    )
    ranked_df = (
        examples.withColumn("key", xxhash64("text"))
        .coalesce(get_parallelism(examples.sparkSession))
        .mapInArrow(
            count_partition_terms, "term string, texts long, toxic long, keys long"
        )
        .groupBy("term")
        .agg(
            *map(
                expr,
                ["sum(texts) as texts", "sum(toxic) as toxic", "bit_xor(keys) as keys"],
            )
        )
        .filter((toxic >= 2) & (precision >= max(_MIN_PRECISION, prior)))
        .groupBy("toxic", "keys")
        .agg(expr(best_term_expr))
        .select("best.term", "best.texts", "toxic")
        .orderBy(log_likelihood_ratio.desc(), "term")
    )
    precisions = {row.term: row.toxic / row.texts for row in ranked_df.collect()}
    featurizer = LabelingFunctions(list(precisions))
    sample = _apply_voters(examples, featurizer).toArrow().sort_by("key")
    features = _build_features(sample, featurizer)
    _, weights = fit_lasso(
        features, _extract_labels(sample), _MINING_PENALTY, positive=True
    )
    learned_lexicons = {"sure": [], "likely": []}
    for term in itertools.compress(precisions, weights >= _MIN_LEXICON_WEIGHT):
        learned_lexicons[
            "sure" if precisions[term] >= _HIGH_PRECISION else "likely"
        ].append(term)
    return list(precisions), learned_lexicons


def _apply_voters(df: DataFrame, lfs: LabelingFunctions) -> DataFrame:
    """Return each row's LF votes and features, with its `label` and a text hash as `key`."""
    lf_udf = make_text_udf(
        lfs.examine, "votes long, features array<int>, values array<float>"
    )
    return df.select(
        xxhash64(text_or_empty()).alias("key"),
        col("label").cast("double").alias("label"),
        lf_udf(text_or_empty()).alias("found"),
    ).select("key", "label", "found.*")


def _extract_labels(table: pa.Table) -> np.ndarray:
    return table["label"].fill_null(np.nan).to_numpy()


def _unpack_votes(table: pa.Table) -> np.ndarray:
    return (
        table["votes"].to_numpy()[:, None] >> np.arange(MAX_LABELING_FUNCTIONS)
    ) & 1 == 1


def _to_sparse_entries(features: pa.Array, values: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the nonzero entries in COO format: row indices, feature indices and values."""
    coo = (
        pc.list_parent_indices(features),
        pc.list_flatten(features),
        pc.list_flatten(values),
    )
    return tuple(column.to_numpy() for column in coo)


def _build_features(lf_output: pa.Table, lfs: LabelingFunctions) -> list[SparseFeature]:
    rows, features, values = _to_sparse_entries(
        lf_output["features"], lf_output["values"]
    )
    order = np.argsort(features, kind="stable")
    offsets = lengths_to_offsets(np.bincount(features, minlength=lfs.feature_count))
    entries_by_feature = (
        order[start:end] for start, end in itertools.pairwise(offsets)
    )
    return [
        SparseFeature(rows[entries], values[entries]) for entries in entries_by_feature
    ]
