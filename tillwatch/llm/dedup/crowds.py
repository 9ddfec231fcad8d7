"""Prefix filtering for large groups of texts that share most of their words, e.g. templated texts.

In such groups, signatures can't separate near duplicates from the far more numerous pairs just
below the threshold. The texts are therefore re-bucketed by prefix filtering (Xiao et al., 2008),
which has no false negatives. With shingles sorted by ascending document frequency, two texts have
no overlap before their first common shingle. Their *suffixes* (`tail`) from that shingle on thus
give an upper bound on their similarity, and a text only needs to be indexed under the shingles that
leave a long enough suffix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least

from tillwatch.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, to_structs
from tillwatch.llm.dedup.census import (
    REQUEST_SCHEMA,
    BlockKeyIndex,
    resolve_requests,
    group_into_blocks,
)
from tillwatch.llm.dedup.probminhash import Shingles, weighted_shingles
from tillwatch.llm.frames import salted_join
from tillwatch.sources.scratch import stage

# `tail` counts the suffix's distinct `shingles` and their `repeats`; `total` is the text's weight.
_POSTINGS_SCHEMA = (
    "bucket long, node long, tail struct<shingles: long, repeats: long, total: long>"
)


def build_prefix_buckets(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Build prefix postings (`bucket`, `node`, `tail`) from rows of `node` and `text`.

    Any two texts that reach `threshold` share a bucket in which `passes_suffix_filter` holds.
    """
    blocks, num_shards = group_into_blocks(texts)

    def shingle_block(block: pa.Table) -> tuple[np.ndarray, Shingles, BlockKeyIndex]:
        block = block.sort_by("node")
        shingles = weighted_shingles(block["text"].combine_chunks(), shingle_words)
        return (
            block["node"].to_numpy(),
            shingles,
            BlockKeyIndex(shingles.hashes[:, None], num_shards),
        )

    def request_frequencies(block):
        _, _, key_index = shingle_block(block)
        return key_index.questions(
            block["block"][0].as_py(), np.bincount(key_index.codes)
        )

    def build_block_postings(block, responses):
        nodes, shingles, key_index = shingle_block(block)
        return _build_postings(
            nodes, shingles, key_index.replies(responses)[key_index.codes], threshold
        )

    log_doc_freqs = resolve_requests(
        blocks.applyInArrow(request_frequencies, REQUEST_SCHEMA),
        _log_document_frequency,
    )
    postings = stage(
        blocks.cogroup(log_doc_freqs).applyInArrow(
            build_block_postings, _POSTINGS_SCHEMA
        ),
        "buckets",
    )
    # Prune against each bucket's best-case suffix, since no actual member can be a better match.
    bound_expr = "struct(max(tail.shingles) shingles, max(tail.repeats) repeats, min(tail.total) total)"
    bucket_bounds = postings.groupBy("bucket").agg(expr(bound_expr).alias("ideal"))
    joined = salted_join(postings, bucket_bounds, "bucket", spread="node")
    return joined.filter(
        passes_suffix_filter(col("tail"), col("ideal"), threshold)
    ).drop("ideal")


def passes_suffix_filter(
    left_suffix: Column, right_suffix: Column, threshold: float
) -> Column:
    """Return whether two texts that overlap only within these suffixes could reach `threshold`.

    If fractions a and b of their weights overlap, the similarity is at most 1 / (1/a + 1/b - 1).
    """
    max_overlap = least(left_suffix["shingles"], right_suffix["shingles"])
    inv_a, inv_b = (
        suffix["total"] / (max_overlap + suffix["repeats"])
        for suffix in (left_suffix, right_suffix)
    )
    return inv_a + inv_b - 1 <= 1 / threshold


def _log_document_frequency(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each shingle's log-scaled document frequency, where 0 means a single text."""
    return 4 * np.log2(np.bincount(codes, counts))[codes]


def _build_postings(
    nodes: np.ndarray, shingles: Shingles, log_doc_freqs: np.ndarray, threshold: float
) -> pa.Table:
    text_indices = offsets_to_segment_ids(shingles.bounds)
    # The sort is stable, so shingles with the same frequency stay in hash order.
    order = np.lexsort((log_doc_freqs, text_indices))
    cum_weights = lengths_to_offsets(shingles.weights[order])
    ends = shingles.bounds[1:][text_indices]
    suffix_weights = cum_weights[ends] - cum_weights[:-1]
    totals = np.diff(cum_weights[shingles.bounds])[text_indices]
    positions = np.flatnonzero(
        (suffix_weights >= threshold * totals) & (log_doc_freqs[order] > 0)
    )
    lengths = ends[positions] - positions
    suffixes = to_structs(
        shingles=lengths,
        repeats=suffix_weights[positions] - lengths,
        total=totals[positions],
    )
    buckets = shingles.hashes[order[positions]].view(np.int64)
    return pa.table(
        {"bucket": buckets, "node": nodes[text_indices[positions]], "tail": suffixes}
    )
