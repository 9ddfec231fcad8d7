"""Recompression (Jeż): parse equal passages into equal symbols, except at their boundaries.

Each phase replaces every maximal run of one symbol with a new symbol, partitions the alphabet into
left and right symbols, and merges every adjacent left-right pair. A symbol's `name` is a hash of
its components, and one bit of that hash determines its side. All tasks therefore hash and partition
the alphabet consistently, without a shared dictionary.

Every symbol also tracks its *context*: the range of words that determined its formation. Any
occurrence of those words produces the same symbol.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import hash_pairs


class _Symbols(NamedTuple):
    """A sequence of symbols. Each begins at word `start` and has context words `low:high`."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, selector: np.ndarray) -> _Symbols:
        return _Symbols(*(column[selector] for column in self))


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the highest-level symbol whose context fits inside each window of hashed `words`.

    Equal windows have equal anchors regardless of the surrounding text. Returns the anchor hashes,
    which also cover their contexts, and each window's anchor index, or -1 if it has no anchor.
    """
    positions = np.arange(len(words), dtype=np.int32)
    symbols = _Symbols(words, positions, positions, positions + 1)
    levels = []
    for phase in range(window.bit_length()):
        symbols, runs = _replace_runs(symbols, words)
        symbols, pairs = _replace_pairs(symbols, phase, len(words))
        levels += [runs, pairs]
    candidates = _Symbols(*map(np.concatenate, zip(*levels)))
    fits = (
        (candidates.low >= 0)
        & (candidates.high <= len(words))
        & (candidates.high - candidates.low <= window)
    )
    anchors = candidates.take(np.flatnonzero(fits))

    widths = anchors.high - anchors.low
    window_to_anchor = np.full(len(words) + 1, -1, np.int32)
    for width in range(1, window + 1):
        window_to_anchor = np.maximum(window_to_anchor[:-1], window_to_anchor[1:])
        indices = np.flatnonzero(widths == width)
        np.maximum.at(window_to_anchor, anchors.low[indices], indices.astype(np.int32))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words)])
    return (
        hash_pairs(anchors.name, prefix_sums[anchors.high] - prefix_sums[anchors.low]),
        window_to_anchor,
    )


def hash_windows(words: np.ndarray, window: int) -> np.ndarray:
    """Hash every sliding window by combining hashes pairwise until one covers the whole window."""
    hashes, span = words, 1
    while span < window:
        step = min(span, window - span)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _replace_runs(symbols: _Symbols, words: np.ndarray) -> tuple[_Symbols, _Symbols]:
    """Collapse each run into one symbol. Return the updated sequence and the new symbols."""
    hashes, start, _, _ = symbols
    end = np.append(start[1:], np.int32(len(words)))
    # One word is usually enough to distinguish a neighbour. Otherwise, include its whole context.
    first_words = words[start]
    last_words = words[end - 1]
    low = np.minimum(symbols.low, start - 1)
    high = np.maximum(symbols.high, end + 1)
    _extend_contexts(
        low, high, symbols, np.flatnonzero(first_words[:-1] == first_words[1:]), +1
    )
    _extend_contexts(
        low, high, symbols, np.flatnonzero(last_words[:-1] == last_words[1:]) + 1, -1
    )

    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    replaced = _Symbols(hashes, start, low, high).take(is_run_start)
    repeats = np.flatnonzero(~is_run_start)
    run_ids = repeats - np.arange(1, len(repeats) + 1)
    np.minimum.at(replaced.low, run_ids, low[repeats])
    np.maximum.at(replaced.high, run_ids, high[repeats])
    runs, repeat_counts = np.unique(run_ids, return_counts=True)
    replaced.name[runs] = hash_pairs(
        replaced.name[runs], repeat_counts.astype(np.uint64)
    )
    return replaced, replaced.take(runs)


def _replace_pairs(
    symbols: _Symbols, phase: int, word_count: int
) -> tuple[_Symbols, _Symbols]:
    """Merge each left-right pair. Return the updated sequence and the new symbols."""
    is_left = (symbols.name & (1 << phase)) != 0
    # Whether a symbol merges depends on its successor (if left) or its predecessor (if right).
    neighbour = np.arange(len(is_left)) + 2 * is_left
    lows = np.pad(symbols.low, 1, constant_values=-1)
    highs = np.pad(symbols.high, 1, constant_values=word_count + 1)
    low = np.minimum(symbols.low, lows[neighbour])
    high = np.maximum(symbols.high, highs[neighbour])

    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    replaced = _Symbols(symbols.name.copy(), symbols.start, low, high)
    replaced.name[pair_starts] = hash_pairs(
        symbols.name[pair_starts], symbols.name[pair_starts + 1]
    )
    keep_mask = np.ones(len(is_left), bool)
    keep_mask[pair_starts + 1] = False
    return replaced.take(np.flatnonzero(keep_mask)), replaced.take(pair_starts)


def _extend_contexts(
    low: np.ndarray,
    high: np.ndarray,
    symbols: _Symbols,
    indices: np.ndarray,
    offset: int,
) -> None:
    """Extend the contexts at `indices` in place to cover those of their neighbours at `offset`."""
    low[indices] = np.minimum(low[indices], symbols.low[indices + offset])
    high[indices] = np.maximum(high[indices], symbols.high[indices + offset])
