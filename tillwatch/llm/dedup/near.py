"""Near-duplicate detection: ProbMinHash signatures, LSH banding, and exact verification.

Exact duplicates are merged first, so a *node* is a distinct text. Nodes whose signatures match on a
whole band share a *bucket*. Nodes in oversized buckets are re-bucketed by exact prefix filtering
(see `crowds`).

To avoid comparing all pairs in a bucket, each iteration compares a few *pivots* with the members of
other clusters (`class`), merges the clusters that match, and removes those pivots. A bucket is
resolved once its remaining nodes are all in one cluster. A single iteration resolves a group of
near duplicates of any size, and because the pivot count grows with each iteration, no edge within a
bucket is missed.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    first,
    max_by,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from tillwatch.functions.draws import uniform
from tillwatch.llm.arrays import CHUNK_BYTES, hash_pairs, to_lists, to_structs
from tillwatch.llm.dedup.components import merge_components
from tillwatch.llm.dedup.crowds import build_prefix_buckets, passes_suffix_filter
from tillwatch.llm.dedup.probminhash import (
    probability_jaccard,
    signatures,
    weighted_shingles,
)
from tillwatch.llm.frames import (
    StageFunction,
    count_keys,
    select_id_and_text,
    select_retained_rows,
    salted_join,
    make_stage_function,
    make_text_udf,
    text_or_empty,
)
from tillwatch.operators.joins import fan_out_join, prefilter_by_keys
from tillwatch.operators.ranges import KeyCounts
from tillwatch.sources.scratch import stage

_LARGE_BUCKET_SIZE = 32
_PIVOT_GROWTH = 32
_REGISTERS_PER_WORD = 32
_SKETCH_MISS_RATE = 1e-6
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the probability Jaccard similarity of their lower-cased,
    count-weighted shingles reaches `threshold`. A pair with similarity s shares no bucket with
    probability `(1 - s ** band_size) ** bands`: by default 0.00006 at 0.8, and 0.0000003 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and all sizes must be positive"
            )

    @property
    def sketch_words(self) -> int:
        return math.ceil(self.bands * self.band_size / _REGISTERS_PER_WORD)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's LSH bucket per band, and a sketch with two bits per register."""
        num_registers = self.sketch_words * _REGISTERS_PER_WORD
        minhashes = signatures(
            weighted_shingles(texts, self.shingle_words), num_registers
        )
        register_hashes = hash_pairs(
            minhashes, np.arange(num_registers, dtype=np.uint64)
        )
        banded = register_hashes[:, : self.bands * self.band_size].reshape(
            len(texts), self.bands, -1
        )
        bits = (register_hashes >> 62).reshape(len(texts), self.sketch_words, -1)
        sketch = (bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2)
        return to_structs(
            buckets=to_lists(banded.sum(axis=2).view(np.int64)),
            sketch=to_lists(sketch.view(np.int64)),
        )

    def is_plausible(self, left: Column, right: Column) -> Column:
        """Return whether two sketches are close enough in Hamming distance to be near duplicates.

        The cutoff allows a false-negative rate of one in a million.
        """
        num_registers = self.sketch_words * _REGISTERS_PER_WORD
        mismatch_prob = 0.75 * (1 - self.threshold)
        mismatch_pmf = functools.reduce(
            np.convolve, [[1 - mismatch_prob, mismatch_prob]] * num_registers
        )
        max_mismatches = int(
            np.cumsum(mismatch_pmf).searchsorted(1 - _SKETCH_MISS_RATE)
        )
        xor_words = (
            left[word].bitwiseXOR(right[word]) for word in range(self.sketch_words)
        )
        mismatch_counts = (
            bit_count(
                bits.bitwiseOR(shiftright(bits, 1)).bitwiseAND(0x5555555555555555)
            )
            for bits in xor_words
        )
        return functools.reduce(operator.add, mismatch_counts) <= max_mismatches

    def verify(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts reaches the threshold by exact shingle similarity."""
        encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        shingles = weighted_shingles(encoded.dictionary, self.shingle_words)
        pairs = encoded.indices.to_numpy().reshape(2, -1).T
        scores = [
            probability_jaccard(shingles.of(left), shingles.of(right))
            for left, right in pairs
        ]
        return pa.array(np.array(scores) >= self.threshold - _ROUNDING_TOLERANCE)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a cluster: its connected component in the near-duplicate graph.

    Returns `doc_id`, `class_id` (the smallest id in the cluster), `class_size` and `kept`, which is
    true for the row with that id.

    Texts are compared in full. A text shorter than one shingle only matches texts with the same
    words, and null, empty and blank texts form one cluster. A null id is kept only if its cluster
    has no other id. Identical rows are each counted and get the same result. Different texts that
    share an id are evaluated separately. Empty input returns no rows. Other columns are ignored.
    """
    doc_digests, nodes = _cluster_documents(docs, similarity)
    clusters = salted_join(
        nodes, _select_representatives(nodes), "class", spread="node"
    )
    return salted_join(doc_digests, clusters, "digest", spread="doc_id").selectExpr(
        "doc_id",
        "keeper.doc_id as class_id",
        "class_size",
        "doc_id <=> keeper.doc_id and digest = keeper.digest as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all columns, per cluster found by `find_near_duplicates`."""
    _, nodes = _cluster_documents(docs, similarity)
    return select_retained_rows(
        docs, _text_digest(), _select_representatives(nodes).select("keeper.*")
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _select_representatives(nodes: DataFrame) -> DataFrame:
    representative_expr = (
        "min(struct(isnull(first_id), first_id as doc_id, digest)) as keeper"
    )
    return nodes.groupBy("class").agg(
        expr(representative_expr), F.sum("copies").alias("class_size")
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text `digest`, and the cluster (`class`) of each distinct text."""
    df = select_id_and_text(docs).withColumns(
        {"digest": _text_digest(), "key": xxhash64("text")}
    )
    signature_schema = "buckets array<long>, sketch array<long>"
    signature = make_text_udf(similarity.sign, signature_schema, CHUNK_BYTES // 4)(
        "text"
    )
    doc_signatures = stage(
        df.withColumn("signature", signature).drop("text"), "signatures"
    )
    distinct = doc_signatures.groupBy("digest", "key").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        first("signature").alias("signature"),
    )
    # Materialize the nodes so that their generated ids stay stable.
    nodes = stage(distinct.withColumn("node", monotonically_increasing_id()), "nodes")

    banded = nodes.select("node", explode("signature.buckets").alias("bucket"))
    shared_buckets = banded.groupBy("bucket").count().filter("count > 1")
    members = stage(
        salted_join(banded, shared_buckets, "bucket", spread="node"), "buckets"
    )
    stage_fn = make_stage_function(members)
    in_large_bucket = col("count") > _LARGE_BUCKET_SIZE
    candidates = nodes.join(
        members.groupBy("node").agg(F.max("count").alias("count")), "node"
    )
    candidates = stage_fn(
        candidates.selectExpr("* except (signature)", "signature.sketch"), "suspects"
    )
    texts = prefilter_by_keys(df, candidates, "key").dropDuplicates(["digest"])
    texts = texts.join(candidates, "digest").select("node", "text", "count")
    texts = stage(texts, "texts", compression="zstd")

    prefix_buckets = build_prefix_buckets(
        texts.filter(in_large_bucket),
        similarity.shingle_words,
        similarity.threshold - _ROUNDING_TOLERANCE,
    )
    members = prefix_buckets.unionByName(
        members.filter(~in_large_bucket).drop("count"), allowMissingColumns=True
    )
    members = members.join(candidates.select("node", "sketch"), "node")
    clusters = _link(members, texts.drop("count"), similarity, stage_fn)
    clustered_nodes = nodes.join(clusters, "node", "left").selectExpr(
        "node", "digest", "first_id", "copies", "coalesce(class, node) as class"
    )
    return doc_signatures.select("doc_id", "digest"), stage(clustered_nodes, "classes")


def _link(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    stage_fn: StageFunction,
) -> DataFrame:
    """Iteratively merge near duplicates and return the `class` of each node in `texts`."""
    clusters = texts.selectExpr("node", "node as class")
    members = members.withColumn("class", col("node"))
    for iteration in itertools.count():
        members = stage_fn(
            _with_pivots(stage_fn(members, "buckets"), _PIVOT_GROWTH**iteration),
            "buckets",
        )
        if members.isEmpty():
            return clusters
        pairs = stage_fn(_generate_candidate_pairs(members, similarity), "pairs")
        key_counts = count_keys(pairs, "node", "pivot")
        if key_counts.rows:
            clusters = merge_components(
                clusters, _verify_pairs(pairs, key_counts, texts, similarity), stage_fn
            )
        members = (
            members.filter("not is_pivot")
            .drop("class", "is_pivot")
            .join(clusters, "node")
        )


def _with_pivots(members: DataFrame, num_pivots: int) -> DataFrame:
    """Keep buckets with multiple clusters, and flag about `num_pivots` nodes in each as `is_pivot`.

    One pivot is the bucket's smallest node or, in a prefix bucket, the node whose suffix covers the
    largest fraction of its weight. The rest are sampled from outside the largest cluster. A node
    has the same random value in every bucket, so buckets mostly generate the same candidate pairs.
    """
    pivot_sort_key = struct(expr("tail.total / (tail.shingles + tail.repeats)"), "node")
    unresolved_buckets = (
        members.groupBy("bucket", "class")
        .agg(count("*").alias("size"), F.min(pivot_sort_key).alias("first"))
        .groupBy("bucket")
        .agg(
            F.min("first")["node"].alias("first"),
            max_by("class", struct("size", "class")).alias("largest"),
            (F.sum("size") - F.max("size")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    scaled_random = uniform("node", "pivots") * col("outsiders")
    is_sampled = (col("class") != col("largest")) & (scaled_random < num_pivots - 1)
    is_pivot = (col("node") == col("first")) | is_sampled
    joined = salted_join(members, unresolved_buckets, "bucket", spread="node")
    return joined.select(*members.columns, is_pivot.alias("is_pivot"))


def _generate_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each `pivot` with same-bucket nodes from other clusters that pass the prefilters."""
    pivots = members.filter("is_pivot").selectExpr(
        "bucket",
        "node as pivot",
        *(f"{name} as pivot_{name}" for name in ("class", "sketch", "tail")),
    )
    can_reach_threshold = passes_suffix_filter(
        col("tail"), col("pivot_tail"), similarity.threshold - _ROUNDING_TOLERANCE
    )
    pairs = (
        fan_out_join(members, pivots, "bucket")
        .filter("class != pivot_class and (not is_pivot or node > pivot)")
        .filter(col("tail").isNull() | can_reach_threshold)
        .filter(similarity.is_plausible(col("sketch"), col("pivot_sketch")))
    )
    return pairs.select("node", "class", "pivot", "pivot_class").distinct()


def _verify_pairs(
    pairs: DataFrame,
    key_counts: KeyCounts,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return an edge between clusters (`one`, `other`) for each verified near-duplicate pair."""
    joined = pairs
    for join_key, salt_col in (("node", "pivot"), ("pivot", "node")):
        candidate_texts = prefilter_by_keys(
            texts.toDF(join_key, f"{join_key}_text"),
            pairs,
            join_key,
            count=key_counts.rows,
        )
        joined = salted_join(
            joined, candidate_texts, join_key, spread=salt_col, like=key_counts
        )
    is_near_duplicate = make_text_udf(similarity.verify, "boolean", CHUNK_BYTES // 4)
    edges = joined.filter(is_near_duplicate("node_text", "pivot_text"))
    return edges.selectExpr("class as one", "pivot_class as other")
