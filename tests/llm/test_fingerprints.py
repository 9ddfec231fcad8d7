import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, sort_rows, physical_plan, values
from tillwatch.llm.dedup.fingerprints import (
    delete,
    fingerprint,
    from_hex,
    insert,
    fingerprint_similarity,
    to_hex,
    with_fingerprint,
    with_next_document,
)
from tillwatch.llm.queries import fingerprint_likeness


def reference_fingerprint(text):
    lanes = np.zeros(128, int)
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha512(paragraph.encode()).hexdigest()
        lanes += [2 * int(digit, 16) - 15 for digit in digest]
    return "".join(f"{lane % 2**24:06x}" for lane in lanes)


def of(*paragraphs):
    return fingerprint(lit("\n".join(paragraphs)))


def test_fingerprint_depends_on_paragraph_counts_but_not_order(spark):
    result = spark.range(1).select(
        of("a", "b") == of("b", "", "a"), of("a", "b") == of(*"aab")
    )
    assert values(result) == [(True, False)]


def test_stored_fingerprint_supports_paragraph_insert_and_delete(spark):
    stored = from_hex(lit(reference_fingerprint("a\nb\nc")))
    updated = spark.range(1).select(
        to_hex(insert(delete(stored, of("b")), of("d", "a")))
    )
    assert updated.collect() == [(reference_fingerprint("d\na\na\nc"),)]


def test_lanes_wrap_around_on_overflow(spark):
    max_lanes = from_hex(lit("7fffff" * 128))
    doubled = insert(max_lanes, max_lanes)
    result = spark.range(1).select(
        to_hex(doubled), delete(doubled, max_lanes) == max_lanes
    )
    assert result.collect() == [("fffffe" * 128, True)]


def test_similarity_approximates_paragraph_overlap(spark):
    paragraphs = [f"paragraph {n}" for n in range(40)]
    similarity_cols = [
        fingerprint_similarity(of(*paragraphs[:20]), of(*paragraphs[n : n + 20]))
        for n in (0, 2, 10, 20)
    ]
    scores = (
        spark.range(1)
        .select(
            *similarity_cols,
            fingerprint_similarity(of(), of()),
            fingerprint_similarity(of(), of("a")),
        )
        .first()
    )
    assert scores[1:4] == pytest.approx((0.9, 0.5, 0), abs=0.2)
    assert (scores[0], *scores[4:]) == (1, 1, 0)


def test_handles_edge_case_rows(odd_docs):
    fingerprinted = with_fingerprint(odd_docs, "digest")
    assert fingerprinted.columns == odd_docs.columns
    digests = sort_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert values(fingerprinted, "doc_id", "digest") == digests
    ordered = sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id != -(2**63)
    )
    expected = [
        (*row, text) for row, (_, text) in zip(ordered, [*ordered[1:], ordered[0]])
    ]
    paired = with_next_document(odd_docs.where(f"doc_id is distinct from {-(2**63)}"))
    assert_same_rows(paired.select("doc_id", "text", "next_text").collect(), expected)


def test_handles_single_row_and_empty_input(spark, no_docs):
    assert values(with_next_document(documents(spark, [(7, "x")])), "next_text") == [
        ("x",)
    ]
    assert with_next_document(no_docs).count() == with_fingerprint(no_docs).count() == 0


def test_report_matches_reference_and_uses_no_python_udfs(
    spark, small_dir, sample_texts
):
    report = fingerprint_likeness(spark, small_dir)
    rows = sorted(report.collect())
    texts = list(sample_texts.values())
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(report))
    for row, text, next_text in zip(rows, texts, [*texts[1:], texts[0]], strict=True):
        edited = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        assert row[1:5] == (
            len(text),
            digest,
            reference_fingerprint(text),
            reference_fingerprint(edited),
        )
    similarity_to_edited, similarity_to_next = np.mean(
        [row[5:] for row in rows], axis=0
    )
    assert similarity_to_edited > 0.3 and similarity_to_next < 0.1
