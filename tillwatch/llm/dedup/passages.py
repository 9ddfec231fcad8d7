"""Passage-level deduplication: remove passages that already occur in an earlier document.

Documents are partitioned into blocks once, followed by two distributed key lookups (see `census`):

1. Each block runs recompression on its words and emits the anchor of every window. A window whose
   anchor occurs in no other document can't be a duplicate, which rules out most of the corpus at a
   cost of a few bytes per word.
2. Each remaining candidate window is hashed to a 128-bit key. The registry partition for that key
   checks whether it also occurs in a document with a smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import lengths_to_offsets, split_words, to_lists, to_structs
from tillwatch.llm.dedup.census import (
    BLOCK_BYTES,
    REQUEST_SCHEMA,
    BlockKeyIndex,
    resolve_requests,
    group_into_blocks,
)
from tillwatch.llm.dedup.recompression import window_anchors, hash_windows
from tillwatch.llm.frames import select_id_and_text

_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, length: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a smaller `doc_id`.

    Words are split on spaces, tabs and line breaks, and compared without normalization. Windows are
    matched against the original input, not the deduplicated output. Returns one row per input row:
    `doc_id`, the remaining `text` joined by single spaces, `n_words`, `n_removed`, and the
    `removed` spans as zero-based word offsets and lengths.

    Null or empty texts have no words, and long texts are never truncated. Duplicates within a
    document, or among rows with the same id, are kept. Null ids sort last. Empty input produces
    empty output. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")
    blocks, num_registries = group_into_blocks(select_id_and_text(docs), block_bytes)

    def build_anchor_requests(texts):
        return _DocumentBlock(texts, window, num_registries).ask_about_anchors()

    def build_window_requests(texts, responses):
        return _DocumentBlock(texts, window, num_registries).ask_about_windows(
            responses
        )

    def remove_duplicates(texts, responses):
        return _DocumentBlock(texts, window, num_registries).cut_repeats(responses)

    anchor_responses = resolve_requests(
        blocks.applyInArrow(build_anchor_requests, REQUEST_SCHEMA), _is_duplicate_key
    )
    window_requests = blocks.cogroup(anchor_responses).applyInArrow(
        build_window_requests, REQUEST_SCHEMA
    )
    window_responses = resolve_requests(
        window_requests, _occurs_in_earlier_doc, name_words=2
    )
    return blocks.cogroup(window_responses).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


def _is_duplicate_key(codes: np.ndarray, _: np.ndarray) -> np.ndarray:
    return np.bincount(codes)[codes] > 1


def _min_doc_ids(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document id for each distinct key."""
    min_ids = np.full(codes.max(initial=-1) + 1, _NULL_ID_SENTINEL)
    np.minimum.at(min_ids, codes, doc_ids)
    return min_ids


def _occurs_in_earlier_doc(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of occurrences whose key also appears in a document with a smaller id."""
    return _min_doc_ids(codes, doc_ids)[codes] < doc_ids


class _DocumentBlock:
    """The concatenated words of a block's documents, sorted so task retries see the same order."""

    def __init__(self, texts: pa.Table, window: int, num_registries: int):
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = texts["block"][0].as_py()
        self._window = window
        self._registries = num_registries
        self._doc_ids = texts["doc_id"]
        self._ranks = self._doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()
        self._words = split_words(texts["text"].combine_chunks())
        self._owners = self._words.owners

    def ask_about_anchors(self) -> pa.Table:
        return self._anchors(self._window_starts())[0].questions(self._number)

    def ask_about_windows(self, responses: pa.Table) -> pa.Table:
        starts = self._window_starts()
        anchors, doc_ids, window_to_anchor = self._anchors(starts)
        is_shared = anchors.replies(responses) > 0
        is_shared[anchors.codes[_occurs_in_earlier_doc(anchors.codes, doc_ids)]] = True
        is_candidate = np.zeros(len(self._owners), bool)
        # A window without an anchor has index -1, so it is always a candidate.
        is_candidate[starts] = np.append(is_shared[anchors.codes], True)[
            window_to_anchor
        ]
        windows, doc_ids = self._windows(np.flatnonzero(is_candidate))
        candidate_bitmap = np.packbits(is_candidate).tobytes()
        return windows.questions(
            self._number, _min_doc_ids(windows.codes, doc_ids), candidate_bitmap
        )

    def cut_repeats(self, responses: pa.Table) -> pa.Table:
        candidate_bitmap = b"".join(responses["memo"].drop_null().to_pylist())
        candidates = np.flatnonzero(
            np.unpackbits(np.frombuffer(candidate_bitmap, np.uint8))
        )
        windows, doc_ids = self._windows(candidates)
        has_earlier_match = windows.replies(responses)[windows.codes] > 0
        is_removed = self._covered(
            candidates[
                has_earlier_match | _occurs_in_earlier_doc(windows.codes, doc_ids)
            ]
        )
        vocabulary, codes, offsets = self._words
        retained_offsets = lengths_to_offsets(~is_removed)[offsets]
        retained_words = to_lists(
            vocabulary.cast(pa.string()).take(codes[~is_removed]), retained_offsets
        )
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "text": pc.binary_join(retained_words, " "),
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets) - np.diff(retained_offsets),
                "removed": self._spans(np.flatnonzero(is_removed)),
            }
        )

    def _window_starts(self) -> np.ndarray:
        end_doc_indices = self._owners[self._window - 1 :]
        return np.flatnonzero(self._owners[: len(end_doc_indices)] == end_doc_indices)

    def _anchors(
        self, starts: np.ndarray
    ) -> tuple[BlockKeyIndex, np.ndarray, np.ndarray]:
        """Return a key index of the anchors, their document ids, and each window's anchor index."""
        keys = np.zeros(0, np.uint64)
        window_to_anchor = starts
        if len(starts):
            keys, window_to_anchor = window_anchors(self._words.hashes(), self._window)
            window_to_anchor = window_to_anchor[starts]
        doc_indices = np.full(len(keys) + 1, -1)
        doc_indices[window_to_anchor] = self._owners[starts]
        used = np.flatnonzero(doc_indices[:-1] >= 0)
        compact_indices = np.full(len(keys) + 1, -1)
        compact_indices[used] = np.arange(len(used))
        key_index = BlockKeyIndex(keys[used, None], self._registries)
        return (
            key_index,
            self._ranks[doc_indices[used]],
            compact_indices[window_to_anchor],
        )

    def _windows(self, starts: np.ndarray) -> tuple[BlockKeyIndex, np.ndarray]:
        """Return a key index of the given windows' hashes, and their document ids."""
        positions = np.flatnonzero(self._covered(starts))
        keys = hash_windows(
            self._words.digests()[self._words.codes[positions]], self._window
        )
        key_index = BlockKeyIndex(
            keys[np.searchsorted(positions, starts)], self._registries
        )
        return key_index, self._ranks[self._owners[starts]]

    def _covered(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any of the given windows."""
        deltas = np.zeros(len(self._owners) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + self._window] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    def _spans(self, positions: np.ndarray) -> pa.Array:
        """Merge word positions into contiguous spans for each document."""
        doc_indices = self._owners[positions]
        run_starts = np.flatnonzero(np.diff(positions + doc_indices, prepend=-2) != 1)
        spans = to_structs(
            start=positions[run_starts] - self._words.bounds[doc_indices[run_starts]],
            length=np.diff(run_starts, append=len(positions)),
        )
        return to_lists(
            spans,
            lengths_to_offsets(
                np.bincount(doc_indices[run_starts], minlength=len(self._ranks))
            ),
        )
