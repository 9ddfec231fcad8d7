import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import CONFLICTING_COLUMNS, documents, generate_text
from tests.support import values
from tillwatch.llm.dedup.components import merge_components
from tillwatch.llm.dedup.crowds import build_prefix_buckets
from tillwatch.llm.dedup.near import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillwatch.llm.dedup.probminhash import (
    probability_jaccard,
    signatures,
    weighted_shingles,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def count_shingles(text, size):
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def reference_probability_jaccard(x, y):
    ratios = Counter((x[i], y[i]) for i in x & y)
    return sum(
        n / sum(max(x[j] / a, y[j] / b) for j in x | y) for (a, b), n in ratios.items()
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return sorted((node, min(members)) for node, members in components.items())


def reference_clusters(texts):
    counts = [count_shingles(text, 5) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_probability_jaccard(counts[a], counts[b]) >= 0.8 - 1e-9
    ]
    return reference_connected_components(range(len(texts)), edges)


@pytest.mark.parametrize("vocabulary", [2, 5, 40])
def test_signatures_estimate_probability_jaccard_similarity(vocabulary):
    texts = [
        generate_text(1, 150, vocabulary),
        generate_text(1, 90, vocabulary) + " w0" * 60 + " other words",
    ]
    shingles = weighted_shingles(pa.array(texts), 2)
    expected = reference_probability_jaccard(
        *(count_shingles(text, 2) for text in texts)
    )
    assert probability_jaccard(shingles.of(0), shingles.of(1)) == pytest.approx(
        expected
    )
    signature_a, signature_b = signatures(shingles, 8192)
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.025)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(["", "short", generate_text(1, 3000), "a " * 500])
    batch_signatures = signatures(weighted_shingles(texts, 5), 64)
    for i, signature in enumerate(batch_signatures):
        assert (
            signatures(weighted_shingles(texts[i : i + 1], 5), 64) == signature
        ).all()


def test_merges_components_of_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [*itertools.pairwise(chain), *((399, n) for n in range(100, 399)), (50, 50)]
    members = spark.range(400).selectExpr("id as node", "id as class")
    merged = merge_components(
        members, spark.createDataFrame(edges, "one long, other long")
    )
    assert values(merged) == reference_connected_components(range(400), edges)


def test_prefix_filter_prunes_candidates_just_below_threshold(spark):
    template = generate_text("template", 150, 10**6).split()

    def make_variant(seed, num_edits):
        positions = random.Random(seed).sample(range(5, 145, 5), num_edits)
        return " ".join(
            f"e{seed}" if i in positions else word for i, word in enumerate(template)
        )

    similar = [make_variant(n, 1) for n in range(10)]
    dissimilar = [make_variant(n, 4) for n in range(10, 500)]
    texts = documents(spark, enumerate(similar + dissimilar)).toDF("node", "text")
    candidates = build_prefix_buckets(texts, 5, 0.8).select("node").distinct()
    assert values(candidates) == [(node,) for node in range(10)]


def test_clusters_match_all_pairs_comparison(spark):
    rng = random.Random(5)
    words = generate_text("base", 400, 10**6).split()
    chain = [words[shift : shift + 100] for shift in range(0, 64, 8)]
    borderline = [words[200:244], words[200:254], words[300:343], words[300:354]]
    large_cluster = [[*words[170:199], *words[360:], f"end{n}"] for n in range(60)]
    # These collide in the same LSH buckets, but each has only one near-duplicate.
    passage = generate_text("passage", 64).split()
    pairs = [
        [*passage, *generate_text(n // 2, 10).split(), f"end{n}"] for n in range(140)
    ]
    texts = [" ".join(text) for text in chain + borderline + large_cluster * 2 + pairs]
    texts += [texts[0].upper(), "spam " * 50, "spam " * 900 + "and eggs", "spam spam"]
    rng.shuffle(texts)
    result = find_near_duplicates(documents(spark, enumerate(texts)))
    assert values(result, "doc_id", "class_id") == reference_clusters(texts)


def test_handles_edge_case_rows(odd_docs):
    assert values(find_near_duplicates(odd_docs)) == [
        (None, None, 1, True),
        (None, LOWEST, 2, False),
        (LOWEST, LOWEST, 2, True),
        (0, 0, 3, True),
        (1, 0, 3, False),
        (2, 0, 3, False),
        (3, 3, 1, True),
        *[(4, 4, 3, True)] * 2,
        *[(5, 5, 1, True)] * 2,
        (HIGHEST, 4, 3, False),
    ]


def test_keeps_one_complete_row_per_cluster(odd_docs):
    result = drop_near_duplicates(odd_docs)
    assert result.columns == odd_docs.columns
    assert values(result.drop("text")) == [
        (n, *CONFLICTING_COLUMNS) for n in (None, LOWEST, 0, 3, 4, 5, 5)
    ]


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).count() == 0


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
