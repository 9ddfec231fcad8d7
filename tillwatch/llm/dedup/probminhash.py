"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020)."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import (
    lengths_to_offsets,
    hash_pairs,
    offsets_to_segment_ids,
    splitmix64,
    split_words,
)


class Shingles(NamedTuple):
    """Each text's distinct shingle hashes in ascending order, weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        segment = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.hashes[segment], self.weights[segment]


def weighted_shingles(texts: pa.Array, size: int) -> Shingles:
    """Build shingles of `size` lowercased words. A shorter or empty text yields one shingle."""
    words = split_words(texts)
    words = words._replace(vocabulary=pc.utf8_lower(words.vocabulary))
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.zeros(len(words.codes) + size * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + size * words.owners] = words.hashes()
    hashes = padded[: len(padded) - size + 1]
    for shift in range(1, size):
        hashes = hash_pairs(hashes, padded[shift : shift + len(hashes)])

    counts = np.maximum(np.diff(words.bounds) - size + 1, 1)
    starts = words.bounds[:-1] + size * np.arange(len(texts))
    hashes = np.concatenate(
        [np.sort(hashes[start : start + n]) for start, n in zip(starts, counts)]
    )
    offsets = lengths_to_offsets(counts)
    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        run_starts.searchsorted(offsets),
    )


def signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute ProbMinHash signatures, as one row of shingle hashes per text.

    The probability that two rows match in a given column equals the similarity of their texts.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a
    random register, which keeps the earliest. A shingle's process stops once its time passes all
    of its text's registers, so a long text costs about one arrival per shingle.
    """
    num_texts = len(shingles.bounds) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signature_hashes = np.zeros(num_texts * num_registers, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_indices = offsets_to_segment_ids(shingles.bounds)
    last_times, num_drawn = np.zeros(len(hashes)), 0
    for iteration in itertools.count():
        num_arrivals = 1 << (iteration // 2)
        seeds = splitmix64(
            np.arange(num_drawn + 1, num_drawn + num_arrivals + 1, dtype=np.uint64)
        )
        random_bits = splitmix64(hashes ^ seeds[:, None])
        intervals = (
            -np.log(((random_bits >> 24).astype(np.int64) + 0.5) / (1 << 40)) / rates
        )
        times = last_times + np.cumsum(intervals, axis=0)
        slots = text_indices * num_registers + (
            (random_bits & 0xFFFFFF).astype(np.int64) * num_registers >> 24
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[slots] == times)
        signature_hashes[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(num_texts, -1).max(axis=1)[text_indices]
        )
        if not len(active):
            return signature_hashes.reshape(num_texts, num_registers)
        hashes = hashes[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_times = times[-1, active]
        num_drawn = num_drawn + num_arrivals


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard similarity of two weighted shingle sets.

    This is the sum, over shared shingles i, of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).
    Without repeated shingles it reduces to the standard Jaccard similarity.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    match_indices = np.minimum(
        right_hashes.searchsorted(left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[match_indices] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[match_indices[is_shared]]
    # When sorted by x / y, the maximum is the y term up to shingle i and the x term after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left_weights.sum() - np.cumsum(x)
    y_prefix_sum = right_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))
