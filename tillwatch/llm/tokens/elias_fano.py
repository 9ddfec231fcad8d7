"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_HEADER = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SAMPLE_INTERVAL = 256


@dataclass(frozen=True)
class EliasFano:
    """A compressed sequence of non-decreasing unsigned 64-bit integers with random access.

    The low bits of each value are bit-packed into `lows`. For the high bits, the value at index `i`
    sets bit `high part + i` of `highs`. `samples` stores the position of every 256th set bit, so
    selecting the i-th set bit scans a few dozen bytes on average.
    """

    count: int
    low_bits: int
    samples: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(
            np.uint8
        ) & 1
        set_positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        highs = np.zeros((max_value >> low_bits) + count, np.uint8)
        highs[set_positions] = 1
        samples = set_positions[::_SAMPLE_INTERVAL].astype("<u4")
        return cls(count, low_bits, samples, _pack_bits(highs), _pack_bits(lows))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, high_bytes, low_bits = struct.unpack_from(_HEADER, data)
        samples = np.frombuffer(
            data, "<u4", -(-count // _SAMPLE_INTERVAL), _HEADER_BYTES
        )
        bits = np.frombuffer(data, np.uint8)[_HEADER_BYTES + samples.nbytes :]
        return cls(count, low_bits, samples, bits[:high_bytes], bits[high_bytes:])

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.count, len(self.highs), self.low_bits)
        return (
            header + self.samples.tobytes() + self.highs.tobytes() + self.lows.tobytes()
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices `start` to `stop - 1`."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"no values {start} to {stop} among {self.count}")
        if start == stop:
            return np.zeros(0, np.uint64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = _unpack_bits(self.lows, start * self.low_bits, stop * self.low_bits)
        shifts = np.arange(self.low_bits, dtype=np.uint64)
        low = (bits.reshape(stop - start, self.low_bits) << shifts).sum(
            axis=1, dtype=np.uint64
        )
        return (high << self.low_bits) | low

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions in `highs` of the set bits with ranks `start` to `stop - 1`."""
        start_sample, offset = divmod(start, _SAMPLE_INTERVAL)
        end_sample = -(-stop // _SAMPLE_INTERVAL)
        begin = int(self.samples[start_sample])
        end = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_positions = begin + np.flatnonzero(_unpack_bits(self.highs, begin, end))
        return set_positions[offset : offset + stop - start]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    bits = np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")
    return bits[begin % 8 :][: end - begin]
