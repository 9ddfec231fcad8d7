"""One job per operator, run over the full `documents` or `pages` table of a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, sha2

from tillwatch.llm.corpus import (
    FILE_END_ID,
    SEQUENCE_END_ID,
    SEQUENCE_LENGTH,
    fit_balanced_mixture,
    is_held_out,
    open_encoder,
    read_corpus_table,
    training_labels,
)
from tillwatch.llm.dedup.exact import find_exact_duplicates
from tillwatch.llm.dedup.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    to_hex,
    with_next_document,
)
from tillwatch.llm.dedup.near import SimilarityConfig, find_near_duplicates
from tillwatch.llm.dedup.passages import remove_repeated_passages
from tillwatch.llm.pages.extraction import fit_block_labeller, with_main_text
from tillwatch.llm.scoring.quality import fit_quality_model, with_quality
from tillwatch.llm.scoring.toxicity import fit_toxicity_model, with_toxicity
from tillwatch.llm.tokens.files import read_token_files, write_token_files
from tillwatch.llm.tokens.packing import split_into_segments, token_count
from tillwatch.sources.scratch import new_scratch_path


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    power: float = 0.5,
    max_rate: float = 4.0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Compute document sampling rates that balance languages and sources at equal total tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_balanced_mixture(
        docs, open_encoder(spark, tokenizer), power, max_rate
    ).rates()


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for quality, using rules learned from the training labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return _to_predictions(with_quality(docs, model), threshold)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document for toxicity, using lexicons mined from the training labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return _to_predictions(with_toxicity(docs, model), threshold)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = with_main_text(pages, fit_block_labeller(pages))
    length = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", length.alias("n_chars"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to token files and return a per-document index of their contents.

    If `files_dir` is not set, the files are written to the shared scratch directory.
    """
    path = files_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, path, open_encoder(spark, tokenizer), FILE_END_ID)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_copy_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Assign every document to a near-duplicate cluster, in which the smallest id is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(threshold, shingle_words))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, fold_case=True, keep_largest=True).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    length: int = SEQUENCE_LENGTH,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences by ascending id, and return each segment's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    segments = split_into_segments(
        docs, open_encoder(spark, tokenizer), SEQUENCE_END_ID, length
    )
    return segments.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint similarity to an edited copy and to the next document.

    The edit replaces the second half of the text with the beginning of the next document.
    """
    edit_expr = (
        "concat(left(text, n_chars - n_chars div 2), left(next_text, n_chars div 2))"
    )
    return (
        with_next_document(read_corpus_table(spark, data_dir, "documents"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", expr(edit_expr))
        .withColumn("edited_lanes", fingerprint(col("edited")))
        .select(
            "doc_id",
            "n_chars",
            sha2("edited", 256).alias("edited_sha256"),
            to_hex(col("lanes")).alias("fingerprint"),
            to_hex(col("edited_lanes")).alias("edited_fingerprint"),
            fingerprint_similarity(col("lanes"), col("edited_lanes")).alias(
                "near_edited"
            ),
            fingerprint_similarity(col("lanes"), col("next_lanes")).alias("near_next"),
        )
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
