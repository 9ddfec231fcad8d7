"""Reader and writer for token shard files.

All numbers are little-endian. A shard contains, in order:

1. the concatenated token ids, 2 or 4 bytes each, so a trainer can memory-map them from byte 0;
2. the Elias-Fano encoded document start offsets, including the final end offset;
3. the Elias-Fano encoded document ids, relative to the first. Null ids sort first and are counted;
4. a footer: the three section sizes in bytes, first id, null count, id width and magic bytes.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.tokens.elias_fano import EliasFano

_FOOTER = "<QIIqIB4s"
_MAGIC = b"TEF1"


class ShardWriter:
    """Streams documents, given in ascending id order, to a shard. Only the index is buffered."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._doc_ids, self._lengths = [], []
        self.documents = self.tokens = 0

    def add(self, doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray) -> None:
        self._stream.write(token_ids.astype(f"<u{self._id_bytes}").tobytes())
        # Copy the ids, since a slice would keep its whole batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(bounds))
        self.documents += len(doc_ids)
        self.tokens += len(token_ids)

    def finish(self) -> None:
        non_null_ids = pa.concat_arrays(self._doc_ids).drop_null().to_numpy()
        first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        offsets = EliasFano.encode(
            lengths_to_offsets(np.concatenate(self._lengths))
        ).to_bytes()
        doc_ids = EliasFano.encode((non_null_ids - first_id).view(np.uint64)).to_bytes()
        sizes = self.tokens * self._id_bytes, len(offsets), len(doc_ids)
        null_count = self.documents - len(non_null_ids)
        footer = struct.pack(
            _FOOTER, *sizes, first_id, null_count, self._id_bytes, _MAGIC
        )
        self._stream.write(offsets + doc_ids + footer)


class ShardReader:
    """Provides random access to ranges of a shard's documents by zero-based index."""

    def __init__(self, file: pa.NativeFile):
        footer_bytes = struct.calcsize(_FOOTER)
        footer = file.read_at(footer_bytes, max(file.size() - footer_bytes, 0))
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        *sizes, self._first_id, self._nulls, self._id_bytes, _ = struct.unpack(
            _FOOTER, footer
        )
        token_bytes, offset_bytes, doc_id_bytes = sizes
        index = file.read_at(offset_bytes + doc_id_bytes, token_bytes)
        self._starts = EliasFano.from_bytes(index[:offset_bytes])
        self._doc_ids = EliasFano.from_bytes(index[offset_bytes:])
        self._file = file
        self.documents = self._starts.count - 1

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents in `[start, stop)`, plus the final end offset."""
        return self._starts.values(start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of documents in `[start, stop)`."""
        begin, end = (int(self.bounds(i, i)[0]) * self._id_bytes for i in (start, stop))
        return np.frombuffer(
            self._file.read_at(end - begin, begin), f"<u{self._id_bytes}"
        )

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the `doc_id` of each document in `[start, stop)`."""
        relative_ids = self._doc_ids.values(
            max(start - self._nulls, 0), max(stop - self._nulls, 0)
        )
        non_null_ids = pa.array(relative_ids.view(np.int64) + self._first_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )
