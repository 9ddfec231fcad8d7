"""Exact deduplication, using Patricia tries keyed on the full text to select the row to keep."""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, octet_length, xxhash64

from tillwatch.llm.arrays import CHUNK_BYTES
from tillwatch.llm.dedup.patricia import Entry, PatriciaTrie
from tillwatch.llm.frames import (
    select_id_and_text,
    select_retained_rows,
    salted_join,
    make_text_udf,
    text_or_empty,
)
from tillwatch.session import get_parallelism
from tillwatch.sources.scratch import stage

TRIE_BYTES = 96 << 20

# Finalized entries are identified by `digest`. Those that need another pass keep the full `key`.
_ENTRY_SCHEMA = "key binary, owner long, copies long, digest binary"
_ENTRY_TYPES = dict(
    key=pa.binary(), owner=pa.int64(), copies=pa.int64(), digest=pa.binary()
)


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Map each row to the row retained from its group of exact duplicates.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and the SHA-256 `digest` of the compared
    bytes. `fold_case` lower-cases only ASCII letters before comparing. The smallest id is kept, or
    the largest with `keep_largest`. Each task holds at most about `trie_bytes` of text.

    Texts are compared in full, and null equals empty. A null id is kept only if its group has no
    other id. Identical rows are each counted and returned, so every row whose id is `keep_id` is
    marked `kept`. Empty input returns no rows. Other columns are ignored.
    """
    df = select_id_and_text(docs)
    doc_digests = stage(
        df.select("doc_id", _text_digest(fold_case).alias("digest")), "digests"
    )
    groups = _owners(df, fold_case, keep_largest, trie_bytes)
    return salted_join(doc_digests, groups, "digest", spread="doc_id").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id as kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Keep exactly one row per text, with all columns, as selected by `find_exact_duplicates`."""
    groups = _owners(select_id_and_text(docs), fold_case, keep_largest, trie_bytes)
    return select_retained_rows(
        docs, _text_digest(fold_case), groups.selectExpr("keep_id as doc_id", "digest")
    )


def _owners(
    df: DataFrame, fold_case: bool, keep_largest: bool, trie_bytes: int
) -> DataFrame:
    """Return `digest`, `keep_id` and `group_size` for each distinct text.

    A map-side trie combines duplicates before the shuffle, reducing even a huge group to a row or
    two per task. Texts are then repartitioned by length and content hash for the final aggregation.
    A trie that exceeds its memory budget spills subtrees to shared storage for another pass.
    """
    # Tries keep the smallest id. Bitwise NOT reverses the order without overflow.
    sort_key = bitwise_not if keep_largest else col
    partial_agg = functools.partial(
        _aggregate_partial, fold_case=fold_case, trie_bytes=trie_bytes
    )
    final_agg = functools.partial(_aggregate_final, trie_bytes=trie_bytes)
    pending = df.select("text", sort_key("doc_id").alias("owner")).mapInArrow(
        partial_agg, _ENTRY_SCHEMA
    )
    pending_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    finalized = []
    for seed in itertools.count():
        num_partitions = max(
            get_parallelism(df.sparkSession), math.ceil(2 * pending_bytes / TRIE_BYTES)
        )
        partitioned = pending.repartition(
            num_partitions, octet_length("key"), xxhash64(lit(seed), "key")
        )
        entries = stage(partitioned.mapInArrow(final_agg, _ENTRY_SCHEMA), "owners")
        finalized.append(entries.filter("digest is not null"))
        pending = entries.filter("digest is null")
        pending_bytes = pending.agg(F.sum(octet_length("key"))).first()[0]
        if pending_bytes is None:
            break
    return functools.reduce(DataFrame.union, finalized).select(
        "digest", sort_key("owner").alias("keep_id"), col("copies").alias("group_size")
    )


def _iter_dedup_keys(texts: pa.Array, fold_case: bool) -> Iterator[bytes]:
    normalized = pc.ascii_lower(texts) if fold_case else texts
    return (key.as_py() for key in normalized.cast(pa.large_binary()))


def _text_digest(fold_case: bool) -> Column:
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(key).digest() for key in _iter_dedup_keys(texts, fold_case)]
        )

    return make_text_udf(compute_digests, "binary")(text_or_empty())


def _aggregate_partial(
    batches: Iterator[pa.RecordBatch], fold_case: bool, trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()
    for batch in batches:
        for key, doc_id in zip(
            _iter_dedup_keys(batch["text"], fold_case), batch["owner"].to_pylist()
        ):
            trie.insert(key, doc_id, 1)
            if trie.size > trie_bytes:
                yield from _to_record_batches(
                    trie.spill(trie_bytes // 2, close=False), settled=False
                )
    yield from _to_record_batches(trie.entries(), settled=False)


def _aggregate_final(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()

    def insert_and_spill() -> Iterator[Entry]:
        for batch in batches:
            keys = (key.as_py() for key in batch["key"])
            for entry in zip(
                keys, batch["owner"].to_pylist(), batch["copies"].to_pylist()
            ):
                if not trie.insert(*entry):
                    yield entry
                elif trie.size > trie_bytes:
                    yield from trie.spill(trie_bytes // 2, close=True)

    yield from _to_record_batches(insert_and_spill(), settled=False)
    yield from _to_record_batches(trie.entries(), settled=True)


def _to_record_batches(
    entries: Iterator[Entry], settled: bool
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_ENTRY_TYPES)
    for first_entry in entries:
        rows, batch_bytes = [], 0
        for key, doc_id, count in itertools.chain([first_entry], entries):
            digest = hashlib.sha256(key).digest() if settled else None
            rows.append((None if settled else key, doc_id, count, digest))
            batch_bytes += len(key) + 100
            if batch_bytes > CHUNK_BYTES:
                break
        yield pa.record_batch(list(zip(*rows)), schema=schema)
