"""Pack documents into training sequences by concatenating token ids and splitting at a fixed length.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import iter_text_chunks, to_binary
from tillwatch.llm.frames import select_id_and_text
from tillwatch.llm.tokens.encoding import Encoder
from tillwatch.operators.joins import fits_broadcast
from tillwatch.sources.scratch import stage

ID_BYTES = 4


def token_count(ids: str) -> Column:
    """Return the number of token ids in a binary column."""
    return (octet_length(ids) / ID_BYTES).cast("long")


def split_into_segments(
    docs: DataFrame, encoder: Encoder, end_id: int, length: int, by_id: bool = True
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and split the stream every `length` tokens.

    Returns one row per segment, the part of a document that falls in one sequence: `sequence_id`
    and `offset` in the sequence, `doc_id` and `start` in the document, `length`, `doc_tokens` and
    `ids`. Only the last sequence can be short. Documents are ordered by ascending id or, if `by_id`
    is false, by input partition order, which avoids the only shuffle.

    The first pass encodes each partition with partition-local offsets. It is materialized so that
    a task retry can't change the counts. The second pass derives each document's global position
    from a prefix sum over the partition totals.

    Null or empty text encodes to just `end_id`, and long text spans as many sequences as needed.
    Null document ids sort first. Rows with duplicate ids are all packed, ordered by text hash.
    Empty input produces no segments. Other columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be positive")
    df = select_id_and_text(docs)
    if by_id:
        df = df.withColumn("tie", xxhash64("text")).orderBy("doc_id", "tie")
    encoded = stage(
        _encode_partitions(df, encoder, end_id), "encoded", compression="zstd"
    )
    positioned = encoded.join(_partition_offsets(encoded), "part").selectExpr(
        "doc_id", "doc_tokens", "ids", "part_offset + local_offset as position"
    )
    sequence_ids = (
        f"sequence(position div {length}, (position + doc_tokens - 1) div {length})"
    )
    start = greatest(col("sequence_id") * length - col("position"), lit(0))
    stop = least((col("sequence_id") + 1) * length - col("position"), "doc_tokens")
    return positioned.withColumn("sequence_id", explode(expr(sequence_ids))).select(
        "sequence_id",
        ((col("position") + start) % length).alias("offset"),
        "doc_id",
        start.alias("start"),
        (stop - start).alias("length"),
        "doc_tokens",
        substring(
            "ids", _tokens_to_bytes(start) + 1, _tokens_to_bytes(stop - start)
        ).alias("ids"),
    )


def assemble_sequences(segments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Combine segments into one row per sequence: `sequence_id`, `n_tokens`, `ids` and `pieces`.

    A short sequence is padded to `length` with `pad_id`, unless `n_tokens` is a power of two.
    """
    record = struct("offset", "doc_id", "start", "length", "doc_tokens", "ids")
    grouped = (
        segments.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(record)).alias("all"),
        )
    )
    ids = aggregate("all", lit(b""), lambda acc, segment: concat(acc, segment["ids"]))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length)
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, _tokens_to_bytes(padded_length), padding).alias("ids"),
        transform("all", lambda segment: segment.dropFields("ids")).alias("pieces"),
    )


def _encode_partitions(df: DataFrame, encoder: Encoder, end_id: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for chunk in (
            batch[span] for batch in batches for span in iter_text_chunks(batch["text"])
        ):
            ids, bounds = encoder.encode(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "part": np.full(len(chunk), partition_id),
                    "local_offset": offset + bounds[:-1],
                    "doc_id": chunk["doc_id"],
                    "doc_tokens": np.diff(bounds),
                    "ids": to_binary(ids, bounds),
                }
            )
            offset += len(ids)

    schema = "part long, local_offset long, doc_id long, doc_tokens long, ids binary"
    return df.mapInArrow(encode_batches, schema)


def _partition_offsets(encoded: DataFrame) -> DataFrame:
    """Return each partition's starting token offset. The window sees only one row per partition."""
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("part")) - col("total")
    offsets = stage(
        totals.select("part", preceding_tokens.alias("part_offset")), "offsets"
    )
    return broadcast(offsets) if fits_broadcast(offsets) else offsets


def _tokens_to_bytes(count: Column) -> Column:
    return (count * ID_BYTES).cast("int")
