"""A naive Bayes classifier over hashed words that assigns soft domain memberships to texts."""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, xxhash64

from tillwatch.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    iter_text_chunks,
    split_words,
)
from tillwatch.llm.frames import select_id_and_text

OTHER = "(other)"

_BUCKETS = 1 << 15
# Dirichlet smoothing: total pseudocount per domain, distributed by the pooled word frequencies.
_PRIOR_WORDS = 1000.0


@dataclass(frozen=True)
class DomainClassifier:
    """Sparse per-domain word log-likelihood ratios, relative to all domains combined.

    A word in any `is_known` bucket contributes the domain's `baselines` entry. For each domain,
    `gains` holds the buckets observed in that domain and their increments over the baseline.
    """

    domains: tuple[str, ...]
    log_priors: np.ndarray
    is_known: np.ndarray
    baselines: np.ndarray
    gains: tuple[tuple[np.ndarray, np.ndarray], ...]

    def posteriors(
        self, texts: pa.Array, words: TokenizedTexts | None = None
    ) -> np.ndarray:
        """Return one row of domain probabilities per text. Texts without words get the priors.

        Words aren't independent, so their summed evidence is divided by the square root of the
        word count. Pass `words` to reuse an existing tokenization.
        """
        words = words or split_words(texts)
        buckets = _hash_to_buckets(words)
        text_indices = words.owners
        log_ratios = np.outer(
            np.bincount(text_indices, self.is_known[buckets], len(texts)),
            self.baselines,
        )
        for domain, (seen_buckets, gains) in enumerate(self.gains):
            dense_gains = np.bincount(seen_buckets, gains, _BUCKETS)
            log_ratios[:, domain] += np.bincount(
                text_indices, dense_gains[buckets], len(texts)
            )
        scores = (
            self.log_priors
            + log_ratios / np.sqrt(np.maximum(np.diff(words.bounds), 1))[:, None]
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> DomainClassifier:
    """Fit a classifier with one domain per label that `labels` (`doc_id`, `label`) gives `docs`.

    Trains on a stratified sample of `max_labelled` documents, split evenly across labels with at
    least one each. Priors are computed from the full table. Null ids and labels are ignored. An id
    counts once per label, using its lexicographically greatest text. If no document is labelled,
    the only domain is `OTHER`.
    """
    texts = select_id_and_text(docs)
    doc_labels = labels.selectExpr(
        "cast(doc_id as long) as doc_id", "cast(label as string) as label"
    )
    doc_labels = (
        doc_labels.dropna().join(texts.select("doc_id"), "doc_id", "semi").distinct()
    )
    label_counts = dict(sorted(doc_labels.groupBy("label").count().collect()))
    if not label_counts:
        return _build_classifier({OTHER: 1}, np.zeros(0, np.int64), np.zeros(0))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_chunks(batch["text"])
        ):
            words = split_words(chunk["text"])
            cells = chunk["domain"].to_numpy()[
                words.owners
            ] * _BUCKETS + _hash_to_buckets(words)
            cells, counts = np.unique(cells, return_counts=True)
            yield pa.record_batch({"cell": cells, "seen": counts})

    sample = texts.join(
        broadcast(_sample_per_label(doc_labels, label_counts, max_labelled)), "doc_id"
    )
    examples = sample.groupBy("doc_id", "domain").agg(F.max("text").alias("text"))
    partial_counts = examples.mapInArrow(count_words, "cell long, seen long")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
        .sort_by("cell")
    )
    return _build_classifier(
        label_counts, totals["cell"].to_numpy(), totals["seen"].to_numpy()
    )


def _sample_per_label(
    doc_labels: DataFrame, label_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample an equal quota of `doc_id`s per label, with the label's index as `domain`.

    Labels below the quota keep all their rows. Most rows are filtered out before the shuffle, so
    only about one quota of rows per label reaches a single task.
    """
    counts = np.array(list(label_counts.values()))
    quota = bisect.bisect(
        range(1, limit + 1), limit, key=lambda n: np.minimum(counts, n).sum()
    )
    quota, hash_range = max(quota, 1), 1 << 62
    thresholds = (np.minimum((1.1 * quota + 100) / counts, 1) * hash_range).astype(
        np.int64
    )
    domains = pa.table(
        {
            "label": list(label_counts),
            "domain": np.arange(len(label_counts)),
            "bar": thresholds,
        }
    )
    sample_hash = pmod(xxhash64("doc_id"), lit(hash_range))
    return (
        doc_labels.join(
            broadcast(doc_labels.sparkSession.createDataFrame(domains)), "label"
        )
        .filter(sample_hash <= col("bar"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("domain").orderBy(sample_hash)),
        )
        .filter(col("place") <= quota)
        .select("doc_id", "domain")
    )


def _build_classifier(
    label_counts: dict[str, int], cells: np.ndarray, word_counts: np.ndarray
) -> DomainClassifier:
    """Build a classifier from document counts per label and word counts per cell.

    `cells` holds flattened (domain, bucket) indices and must be sorted in ascending order.
    """
    domains, buckets = np.divmod(cells, _BUCKETS)
    bucket_counts = np.bincount(buckets, word_counts, _BUCKETS)
    pooled_probs = (bucket_counts + 1 / _BUCKETS) / (bucket_counts.sum() + 1)
    baselines = -np.log1p(
        np.bincount(domains, word_counts, len(label_counts)) / _PRIOR_WORDS
    )
    gains = np.log1p(word_counts / (_PRIOR_WORDS * pooled_probs[buckets]))
    offsets = lengths_to_offsets(np.bincount(domains, minlength=len(label_counts)))
    domain_gains = tuple(
        (buckets[start:end], gains[start:end])
        for start, end in itertools.pairwise(offsets)
    )
    return DomainClassifier(
        tuple(label_counts),
        np.log(list(label_counts.values())),
        bucket_counts > 0,
        baselines,
        domain_gains,
    )


def _hash_to_buckets(words: TokenizedTexts) -> np.ndarray:
    return (words.digests()[:, 0] % _BUCKETS).astype(np.int64)[words.codes]
