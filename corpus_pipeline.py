"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result
is written as Parquet and read back as the next stage's input.

Every stage treats null text as an empty string, never truncates text, and returns empty output for
empty input. All but the last leave row contents unchanged, including extra columns of any name.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.corpus import (
    PAD_ID,
    SEQUENCE_END_ID,
    SEQUENCE_LENGTH,
    fit_balanced_mixture,
    open_encoder,
    read_corpus_table,
    training_labels,
)
from tillwatch.llm.dedup.exact import drop_exact_duplicates
from tillwatch.llm.dedup.near import drop_near_duplicates
from tillwatch.llm.scoring.toxicity import drop_toxic, fit_toxicity_model
from tillwatch.llm.tokens.packing import assemble_sequences, split_into_segments
from tillwatch.session import build_session
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.stored import Warehouse


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null texts, empty texts and duplicate rows are kept."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, training_labels(spark, sf_dir, "toxic"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring ASCII case.

    Keeps the row with the largest id (nulls last). Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs, fold_case=True, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicates. All blank texts form a single cluster.

    Keeps the row with the smallest id (nulls last). Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large languages and sources, upsample small ones, and shuffle the result.

    The total token count is roughly preserved. Null sources form their own group. Language is
    inferred from the text, so it may also be null. Duplicate rows are sampled equally often.
    """
    return fit_balanced_mixture(docs, open_encoder(spark)).draw(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences in input order. A null or empty text yields one EOS token."""
    encoder = open_encoder(spark)
    segments = split_into_segments(
        docs, encoder, SEQUENCE_END_ID, SEQUENCE_LENGTH, by_id=False
    )
    return assemble_sequences(segments, SEQUENCE_LENGTH, PAD_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the packed sequences (none for empty input).

    Each stage's output is saved as a table named after the stage in `out_dir` (default: the shared
    directory), and its intermediate data is then cleaned up. Rerunning with the same `out_dir`
    skips completed stages, so an interrupted run can be resumed.
    """
    warehouse = Warehouse(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        output_table = warehouse.table(stage_name)
        if not output_table.exists():
            with scratch_scope(spark):
                output_table.replace(transform(spark, docs, sf_dir))
        docs = output_table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder for each stage's result")
    arguments = parser.parse_args()
    print(run(build_session(), arguments.corpus, arguments.out).count(), "sequences")
