import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, physical_plan, values
from tillwatch.llm.arrays import splitmix64
from tillwatch.llm.dedup.passages import remove_repeated_passages
from tillwatch.llm.dedup.recompression import window_anchors


def reference_passage_dedup(rows, window):
    doc_words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    windows = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in doc_words
    ]
    min_ranks = {}
    for rank, passages in zip(ranks, windows):
        min_ranks.update(
            (passage, min(rank, min_ranks.get(passage, rank))) for passage in passages
        )
    for (doc_id, _), rank, words, passages in zip(rows, ranks, doc_words, windows):
        duplicate_starts = [
            pos for pos, passage in enumerate(passages) if min_ranks[passage] < rank
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(removed_positions)


def hash_integers(numbers):
    return splitmix64(np.array(numbers, np.uint64) + 1)


@settings(max_examples=300)
@given(st.integers(), st.sampled_from([1, 2, 3, 50]), st.sampled_from([1, 4, 13, 30]))
def test_equal_windows_have_equal_anchors_regardless_of_context(
    seed, vocab_size, window
):
    rng = random.Random(seed)
    vocab = rng.sample(range(10**6), vocab_size)
    phrases = [rng.choices(vocab, k=rng.choice([1, 2, 3, 40])) for _ in range(6)]
    words = sum(rng.choices(phrases, k=60), [])
    hashes, anchors = window_anchors(hash_integers(words), window)
    assert len(anchors) == len(words) - window + 1
    seen = {}
    for pos, anchor in enumerate(anchors):
        anchor_hash = hashes[anchor] if anchor >= 0 else None
        assert (
            seen.setdefault(tuple(words[pos : pos + window]), anchor_hash)
            == anchor_hash
        )


def test_anchors_are_sparse_and_rarely_collide():
    hashes, anchors = window_anchors(
        hash_integers(np.random.default_rng(1).zipf(1.2, 100_000)), 13
    )
    anchor_hashes = hashes[np.unique(anchors[anchors >= 0])]
    assert len(anchor_hashes) < 0.3 * len(anchors) and np.mean(anchors < 0) < 0.02
    assert len(np.unique(anchor_hashes)) > 0.98 * len(anchor_hashes)


@pytest.mark.parametrize("window", [1, 5, 13, 50])
def test_dedup_matches_reference_on_spliced_periodic_and_duplicated_texts(
    spark, window
):
    rng = random.Random(window)
    sources = [
        generate_text(n, 120, vocab_size).split()
        for n, vocab_size in enumerate([1, 2, 3, 99, 999])
    ]
    sources.append(["a", "b", "c"] * 40)

    def generate_fragment():
        start = rng.randrange(60)
        excerpt = rng.choice(sources)[start : start + window + rng.randint(-2, 8)]
        return (
            " ".join(excerpt)
            + rng.choice(" \n\t\x0b")
            + generate_text(rng.random(), rng.randrange(20))
        )

    rows = [
        (rng.randrange(250), " ".join(generate_fragment() for _ in range(4)))
        for _ in range(200)
    ]
    rows += [(n, " ".join(sources[-2])) for n in range(150, 250)]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=4000
    )
    assert_same_rows(
        deduped_df.drop("removed").collect(), reference_passage_dedup(rows, window)
    )


def test_reports_word_spans_and_keeps_repeats_within_a_document(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "x a b c a y z b c a"),
        (3, "a b c x a b"),
        (4, "A b c"),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert values(deduped_df, "doc_id", "text", "removed") == [
        (1, "a b c a b c", []),
        (2, "x y z", [(1, 4), (7, 3)]),
        (3, "", [(0, 6)]),
        (4, "A b c", []),
    ]


def test_dedup_handles_edge_cases_and_shuffles_texts_once(odd_docs):
    deduped_df = remove_repeated_passages(odd_docs, 13).drop("removed")
    assert_same_rows(deduped_df.collect(), reference_passage_dedup(EDGE_CASE_ROWS, 13))
    assert physical_plan(deduped_df).count("ReusedExchange") == 2


def test_dedup_handles_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
