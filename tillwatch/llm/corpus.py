"""Corpus readers, plus the models and settings shared by the corpus jobs and pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillwatch.llm.mixing.domains import fit_domain_classifier
from tillwatch.llm.mixing.mixture import Mixture, TemperedWeights, fit_mixture
from tillwatch.llm.tokens.encoding import Encoder
from tillwatch.sources.inputs import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
PAD_ID = 0
FILE_END_ID = 1
SEQUENCE_END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout whose labels must not be used for training.

    A null id is never held out.
    """
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col` (as `label`) from `labels`, excluding held-out ids."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def open_encoder(spark: SparkSession, tokenizer_path: str | None = None) -> Encoder:
    """Load the tokenizer at `tokenizer_path`, by default `TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    return Encoder(
        spark,
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def fit_balanced_mixture(
    docs: DataFrame, encoder: Encoder, power: float = 0.5, max_rate: float = 4.0
) -> Mixture:
    """Fit a mixture the size of `docs`, weighting languages and sources by `size ** power`.

    Languages serve as the domains. The domain classifier is trained on rows that have a `lang`.
    """
    classifier = fit_domain_classifier(
        docs, docs.select("doc_id", col("lang").alias("label"))
    )
    return fit_mixture(
        docs,
        classifier,
        encoder,
        TemperedWeights(power),
        TemperedWeights(power),
        1.0,
        max_rate,
    )
