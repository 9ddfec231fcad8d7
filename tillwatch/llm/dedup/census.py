"""Corpus-wide bulk key lookups that shuffle little more than the keys themselves.

Texts are hash-partitioned into *blocks* of a few megabytes, and keys (`names`) into the same number
of *shards* (`registry`). A block sends its distinct keys to their shards, packed into one request
row per shard, and receives one byte per key. A shard therefore sees a key at most once per block,
however frequent it is. Positions are not shuffled: a block recomputes its keys in the same order to
decode the responses.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tillwatch.llm.arrays import lengths_to_offsets, from_binary, to_binary
from tillwatch.session import get_parallelism

BLOCK_BYTES = 4 << 20

# `memo` is a pass-through payload, returned to the requesting block unchanged.
REQUEST_SCHEMA = "block long, registry long, names binary, values binary, memo binary"

_RESPONSE_SCHEMA = "block long, registry long, memo binary, replies binary"
_BYTES_PER_ROW = 32


def group_into_blocks(
    df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[GroupedData, int]:
    """Hash-partition a DataFrame with a `text` column into blocks.

    Returns the rows grouped by `block`, and the block count, which is also the shard count.
    """
    total_bytes = df.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
    num_blocks = max(
        get_parallelism(df.sparkSession), math.ceil(total_bytes / block_bytes)
    )
    block_id = pmod(xxhash64(*df.columns), lit(num_blocks))
    return df.withColumn("block", block_id).groupBy("block"), num_blocks


def resolve_requests(
    requests: DataFrame,
    resolver: Callable[[np.ndarray, np.ndarray], np.ndarray],
    name_words: int = 1,
) -> GroupedData:
    """Resolve each shard's requests and return the responses grouped by block.

    Each key is `name_words` 64-bit words wide. `resolver` receives the dictionary code of each
    requested key and any accompanying values, and returns a boolean or a byte for each.
    """

    def resolve_shard(shard_requests: pa.Table) -> pa.Table:
        words, offsets = from_binary(shard_requests["names"], "<u8")
        _, codes = _factorize_rows(words.reshape(-1, name_words))
        results = resolver(
            codes, from_binary(shard_requests["values"], "<i8")[0]
        ).astype(np.uint8)
        metadata = shard_requests.select(["block", "registry", "memo"])
        return metadata.append_column(
            "replies", to_binary(results, offsets // name_words)
        )

    return (
        requests.groupBy("registry")
        .applyInArrow(resolve_shard, _RESPONSE_SCHEMA)
        .groupBy("block")
    )


class BlockKeyIndex:
    """Index of a block's keys, given one per matrix row. `codes` holds their dictionary codes."""

    def __init__(self, names: np.ndarray, num_shards: int):
        self._names, self.codes = _factorize_rows(names)
        self._registry = (self._names[:, 0] % num_shards).astype(
            np.min_scalar_type(num_shards)
        )
        self._order = np.argsort(self._registry, kind="stable")

    def questions(
        self, block_id: int, values: np.ndarray | None = None, memo: bytes | None = None
    ) -> pa.Table:
        """Build one request per target shard, with an optional 64-bit value per distinct key."""
        shard_ids, counts = np.unique(self._registry, return_counts=True)
        values = np.zeros((len(self._names), 0)) if values is None else values
        return pa.table(
            {
                "block": np.full(len(counts), block_id),
                "registry": shard_ids.astype(np.int64),
                "names": to_binary(
                    self._names[self._order], lengths_to_offsets(counts)
                ),
                "values": to_binary(values[self._order], lengths_to_offsets(counts)),
                "memo": pa.array([memo, *[None] * len(counts)][:-1], pa.binary()),
            }
        )

    def replies(self, responses: pa.Table) -> np.ndarray:
        """Decode the responses into one byte per distinct key."""
        results = np.zeros(len(self._names), np.uint8)
        if len(results):
            results[self._order] = from_binary(
                responses.sort_by("registry")["replies"], "u1"
            )[0]
        return results


def _factorize_rows(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's distinct rows in first-seen order, and each row's index into them."""
    buffers = [None, pa.py_buffer(names.tobytes())]
    rows = pa.Array.from_buffers(pa.binary(8 * names.shape[1]), len(names), buffers)
    encoded = rows.dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct = np.empty((len(encoded.dictionary), names.shape[1]), names.dtype)
    distinct[codes] = names
    return distinct, codes
