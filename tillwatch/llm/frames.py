"""DataFrame steps that several of the corpus operators share."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillwatch.llm.arrays import CHUNK_BYTES, iter_text_chunks
from tillwatch.operators.joins import join_with_salt
from tillwatch.operators.ranges import KeyCounts
from tillwatch.sources.scratch import stage

StageFunction = Callable[[DataFrame, str], DataFrame]

# A row stands for a whole text here, so far fewer of them than usual are worth spreading.
MIN_ROWS_PER_RANGE = 400

_NARROW_ROWS_PER_FILE = 200_000


def text_or_empty() -> Column:
    """The column `text`, with null as the empty text."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Just `doc_id` and a never-null `text`, so that no other column can clash with a new one."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def make_text_udf(
    compute: Callable[..., pa.Array], returns: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Make a column function of `compute`, which gets a chunk of texts and any further columns."""

    def in_chunks(*columns: pa.Array) -> pa.Array:
        parts = iter_text_chunks(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in parts]
        )

    in_chunks.__name__ = compute.__name__
    return arrow_udf(in_chunks, returns)


def count_keys(rows: DataFrame, *keys: str) -> KeyCounts:
    """The number of `rows` and the hot values of each of `keys`, for any number of salted joins."""
    return KeyCounts.sample(rows, keys, MIN_ROWS_PER_RANGE)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread: str,
    how: str = "inner",
    like: KeyCounts | None = None,
) -> DataFrame:
    """Join to a `lookup` with one row per key, dealing out the rows of hot keys by `spread`.

    Hot keys are found in a sample of `rows`, or taken from the counts of keys `like` theirs.
    """
    counts = like or count_keys(rows, key)
    return join_with_salt(rows, lookup, counts.salting(key, spread), how)


def make_stage_function(model: DataFrame) -> StageFunction:
    """`stage` for narrow tables about as long as `model`, in no more files than that warrants.

    An iteration over a small share of a large corpus would else spend its time on near-empty files.
    """
    cores = model.sparkSession.sparkContext.defaultParallelism
    files = max(cores, model.count() // _NARROW_ROWS_PER_FILE)
    return lambda rows, label: stage(rows.coalesce(files), label)


def select_retained_rows(
    docs: DataFrame, digest: Column, keepers: DataFrame
) -> DataFrame:
    """One whole row of `docs` for each `doc_id` and `digest` of its text that `keepers` lists.

    Among rows that agree in both, the other columns decide, so the choice is repeatable.
    """

    def identity(text_digest: Column) -> Column:
        number = coalesce(col("doc_id").cast("long").cast("string"), lit(""))
        # If the key could be null, the optimizer would digest every text again to filter by it.
        never_null = coalesce(text_digest, lit(b""))
        return concat(never_null, number.cast("binary")).alias("identity")

    others = col("row").dropFields("text").cast("string")
    place = row_number().over(Window.partitionBy("identity").orderBy(others))
    return (
        docs.select(struct("*").alias("row"), identity(digest))
        .withColumn("place", place)
        .filter("place = 1")
        .join(keepers.select(identity(col("digest"))), "identity", "semi")
        .select("row.*")
    )


def bounded_sample(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """At most `limit` distinct rows, chosen by a hash of `key` whatever their partitioning.

    Most rows are turned away where they lie, so that about `limit` of them meet in one task.
    """
    span = 1 << 62
    draw = pmod(xxhash64(key), lit(span))
    share = min(1.0, (1.1 * limit + 100) / max(rows.count(), 1))
    return rows.filter(draw <= int(share * span)).distinct().orderBy(draw).limit(limit)


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """`text` and `label` of at most `limit` of the documents that `labels` marks by `doc_id`.

    Null ids and labels are ignored. An id counts once, with its highest label and its last text.
    """
    marked = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    chosen = bounded_sample(
        marked.agg(F.max("label").alias("label")), col("doc_id"), limit
    )
    return (
        select_id_and_text(docs)
        .join(broadcast(chosen), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
