"""Flat-array helpers for vectorized text processing on Arrow batches."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20

_BYTES_PER_ROW = 512


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as UTF-8 byte strings."""
        return self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)

    def digests(self) -> np.ndarray:
        """Return a 128-bit hash of each vocabulary entry, as two uint64 columns."""
        digest_bytes = b"".join(map(xxhash.xxh3_128_digest, self.spellings()))
        return np.frombuffer(digest_bytes, "<u8").reshape(-1, 2)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return self.digests()[:, 0][self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace (space and U+0009 to U+000D). A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        encoded.dictionary,
        codes[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over slices of whole texts, about `chunk_bytes` each, to bound task memory."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    return chunk_segments(lengths_to_offsets(row_sizes), chunk_bytes)


def chunk_segments(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Group consecutive segments into chunks with a total length of about `chunk_size`."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(offsets) - 1]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of rows in `values` into one binary value."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * row_bytes)
    buffers = [None, byte_offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and row offsets. The column must have no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.Array:
    """Build one list per segment of `values`, or one per matrix row if `offsets` is omitted."""
    if offsets is None:
        values, offsets = values.ravel(), np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    return splitmix64(left * 0x9E3779B97F4A7C15 + right + 1)
