"""Read and write a corpus as binary files of token ids."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillwatch.llm.arrays import iter_text_chunks, chunk_segments, to_binary
from tillwatch.llm.frames import select_id_and_text
from tillwatch.llm.tokens.encoding import Encoder
from tillwatch.llm.tokens.shards import ShardReader, ShardWriter
from tillwatch.operators.ordered import with_running_sum
from tillwatch.operators.ranges import RangeBounds
from tillwatch.session import get_parallelism
from tillwatch.sources.files import Folder
from tillwatch.sources.scratch import stage

MANIFEST = "manifest.parquet"

_DOCUMENTS_PER_FILE = 1 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    tokens_per_file: int = 1 << 28,
) -> None:
    """Write each text's token ids, followed by `end_id`, to directory `path` in `doc_id` order.

    Each task encodes a `doc_id` range and streams it into files of about `tokens_per_file` tokens,
    in the format described in `shards`. Every task attempt uses unique file names. The manifest is
    committed last and lists only the files from successful attempts, with their global token
    offsets, so a failed task can only leave orphan files that are never read. Raises
    `FileExistsError` if the directory already has a manifest.

    A null or empty text is written as just `end_id`. Null document ids sort first. Rows with a
    duplicate `doc_id` are all written, using the text hash as a tiebreaker. Empty input produces an
    empty manifest. Other columns are ignored.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.holds(MANIFEST):
        raise FileExistsError(f"{path} already holds token files")
    uri = folder.uri
    id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        encoded_chunks = (
            (batch["doc_id"][span], *encoder.encode(batch["text"][span], end_id))
            for batch in batches
            for span in iter_text_chunks(batch["text"])
        )
        for file_idx, first_chunk in enumerate(encoded_chunks):
            file_name = f"tokens-{partition_id:08}-{file_idx:06}-{uuid.uuid4().hex}.bin"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                shard = ShardWriter(stream, id_bytes)
                for chunk in itertools.chain([first_chunk], encoded_chunks):
                    shard.add(*chunk)
                    if (
                        shard.tokens >= tokens_per_file
                        or shard.documents >= _DOCUMENTS_PER_FILE
                    ):
                        break
                shard.finish()
            entry = {
                "file": file_name,
                "documents": shard.documents,
                "tokens": shard.tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sorted_df = (
        select_id_and_text(docs)
        .withColumn("tie", xxhash64("text"))
        .orderBy("doc_id", "tie")
    )
    written_df = sorted_df.mapInArrow(
        write_partition, "file string, documents long, tokens long"
    )
    files_df = stage(written_df, "token-files")
    cumsum_df = with_running_sum(
        files_df, RangeBounds.sample(files_df, ["file"]), col("tokens"), "through"
    )
    manifest_df = cumsum_df.selectExpr(
        "file", "documents", "tokens", "through - tokens as first_token"
    )
    manifest_df.write.parquet(f"{path}/{MANIFEST}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (global token offset) and `ids`.

    `ids` is a binary column of little-endian uint32 values, regardless of their width on disk.
    """
    uri = Folder(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_document_batches(
                    ShardReader(file), entry["first_token"]
                )

    manifest_df = spark.read.schema("file string, first_token long").parquet(
        f"{path}/{MANIFEST}"
    )
    repartitioned_df = manifest_df.repartition(get_parallelism(spark), "file")
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _read_document_batches(
    shard: ShardReader, base_offset: int
) -> Iterator[pa.RecordBatch]:
    for span in chunk_segments(shard.bounds(0, shard.documents), _TOKENS_PER_BATCH):
        offsets = shard.bounds(span.start, span.stop)
        ids = to_binary(
            shard.ids(span.start, span.stop).astype("<u4"), offsets - offsets[0]
        )
        doc_ids = shard.doc_ids(span.start, span.stop)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": base_offset + offsets[:-1], "ids": ids}
        )
