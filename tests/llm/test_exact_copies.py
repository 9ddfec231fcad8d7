from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import CONFLICTING_COLUMNS, documents, generate_text
from tests.support import sort_rows, physical_plan, values
from tillwatch.llm.dedup import exact
from tillwatch.llm.dedup.exact import drop_exact_duplicates, find_exact_duplicates
from tillwatch.llm.dedup.patricia import PatriciaTrie
from tillwatch.sources.scratch import stage

LOWEST, HIGHEST = -(2**63), 2**63 - 1
INSERTS = st.lists(
    st.tuples(st.text("ab\x00", max_size=6).map(str.encode), st.integers(-9, 9))
)


def expected_trie_entries(inserts):
    counts = Counter(key for key, _ in inserts)
    return sorted(
        (key, min(n for k, n in inserts if k == key), counts[key]) for key in counts
    )


@given(INSERTS, st.sampled_from([1, 1500, 10**9]))
def test_trie_emits_each_key_once_regardless_of_spills(inserts, max_bytes):
    pending = [(key, doc_id, 1) for key, doc_id in inserts]
    emitted = []
    while pending:
        trie, spilled = PatriciaTrie(), []
        for entry in pending:
            spilled += (
                trie.spill(max_bytes, close=True) if trie.insert(*entry) else [entry]
            )
        assert list(trie.entries())
        emitted += trie.entries()
        pending = spilled
    assert sorted(emitted) == expected_trie_entries(inserts)


def test_handles_edge_case_rows(odd_docs):
    result = find_exact_duplicates(odd_docs, fold_case=True, keep_largest=True).drop(
        "digest"
    )
    assert values(result) == [
        (None, None, 1, True),
        (None, LOWEST, 2, False),
        (LOWEST, LOWEST, 2, True),
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        *[(4, HIGHEST, 3, False)] * 2,
        *[(5, 5, 1, True)] * 2,
        (HIGHEST, HIGHEST, 3, True),
    ]


def test_keeps_one_complete_row_per_text(odd_docs):
    result = drop_exact_duplicates(odd_docs)
    assert (
        result.columns == odd_docs.columns
        and physical_plan(result).count("ArrowEvalPython") == 1
    )
    expected_ids = [None, LOWEST, 0, 2, 3, 4, 5, 5, HIGHEST]
    assert values(result.drop("text")) == [
        (doc_id, *CONFLICTING_COLUMNS) for doc_id in expected_ids
    ]


def test_handles_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )


def test_case_folding_is_ascii_only(spark):
    docs = documents(spark, enumerate(["Éa", "ÉA", "éa", "Éa "]))
    assert values(find_exact_duplicates(docs, fold_case=True), "keep_id") == [
        (0,),
        (0,),
        (2,),
        (3,),
    ]


def test_spilled_subtrees_are_aggregated_in_later_passes(spark, monkeypatch):
    staged_labels = []

    def stage_spy(df, label):
        staged_labels.append(label)
        return stage(df, label)

    monkeypatch.setattr(exact, "stage", stage_spy)
    rows = [(n, generate_text(n % 80 if n % 3 else "hot", 20)) for n in range(600)]
    result = find_exact_duplicates(documents(spark, rows), trie_bytes=4000)
    groups = {
        text: group
        for text, *group in expected_trie_entries([row[::-1] for row in rows])
    }
    expected = sort_rows((doc_id, *groups[text]) for doc_id, text in rows)
    assert values(result, "doc_id", "keep_id", "group_size") == expected
    assert staged_labels.count("owners") > 1


def test_partial_aggregation_reduces_hot_key_to_one_row():
    batch = pa.record_batch({"text": ["same"] * 1000, "owner": range(1000, 0, -1)})
    (merged,) = exact._aggregate_partial(
        iter([batch] * 3), fold_case=False, trie_bytes=10**6
    )
    assert merged.to_pylist() == [
        {"key": b"same", "owner": 1, "copies": 3000, "digest": None}
    ]
