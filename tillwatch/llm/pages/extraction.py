"""Main-text extraction with a BiLSTM that labels each text block in the context of its page.

No manual labels are needed. The model trains on pages with semantic markup, plus synthetic pages
that reuse the sampled words in other layouts. Some or all role features are masked in half of the
examples, so it also learns to separate articles from boilerplate by structure, words and order.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.frames import bounded_sample, make_text_udf
from tillwatch.llm.pages.blocks import Block, extract_blocks
from tillwatch.llm.pages.features import (
    ROLE_COLUMNS,
    FEATURE_DIM,
    WORD_COLUMNS,
    featurize_blocks,
    labels_from_markup,
)
from tillwatch.llm.pages.layouts import PHRASES, SyntheticPageGenerator
from tillwatch.llm.pages.lstm import BiLstm, init_lstm, train

_HIDDEN_SIZE = 24
_PAGES_PER_BATCH = 24
_CHUNK_BYTES = 1 << 20


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 400,
    max_page_bytes: int = 1 << 18,
    composed_pages: int = 1200,
    steps: int = 400,
) -> BiLstm:
    """Train on the full `html` of up to `max_pages` pages of at most `max_page_bytes` each.

    Both limits bound the data collected to the driver and apply only to training. Sampled pages
    whose markup identifies no main text are skipped. If none remain, the model trains only on the
    `composed_pages` synthetic pages.
    """
    html_df = pages.select(_html_or_empty().alias("html"))
    eligible_df = html_df.filter(octet_length("html") <= max_page_bytes)
    sample = bounded_sample(eligible_df, col("html"), max_pages).collect()
    real_pages = [
        extract_blocks(html) for html in dict.fromkeys(row.html for row in sample)
    ]
    texts = [block.text for page in real_pages for block in page] or sum(
        PHRASES.values(), []
    )
    generator = SyntheticPageGenerator(
        [word for text in texts for word in text.split()], Random(0)
    )
    synthetic_pages = [extract_blocks(generator.page()) for _ in range(composed_pages)]
    rng = np.random.default_rng(0)
    labeller = init_lstm(FEATURE_DIM, _HIDDEN_SIZE, rng)
    train(labeller, _iter_training_batches(real_pages + synthetic_pages, rng), steps)
    return labeller


def with_main_text(
    pages: DataFrame, labeller: BiLstm, output_col: str = "text"
) -> DataFrame:
    """Add or replace `output_col` with the main text of the full `html`, one line per block.

    Null or empty HTML and pages with no main text yield an empty string. Malformed markup is parsed
    on a best-effort basis. The result depends only on the page, so duplicate rows get the same
    text. Preserves all rows and other columns, and requires no shuffle.
    """

    def extract_text(html_batch: pa.Array) -> pa.Array:
        parsed = [extract_blocks(html) for html in html_batch.to_pylist()]
        offsets = lengths_to_offsets([len(page) for page in parsed])
        is_main = np.split(
            labeller.log_odds(featurize_blocks(parsed), offsets) > 0, offsets[1:-1]
        )
        selected = map(itertools.compress, parsed, is_main)
        return pa.array(
            ["\n".join(block.text for block in page) for page in selected], pa.string()
        )

    return pages.withColumn(
        output_col,
        make_text_udf(extract_text, "string", _CHUNK_BYTES)(_html_or_empty()),
    )


def _html_or_empty() -> Column:
    return coalesce(col("html").cast("string"), lit(""))


def _iter_training_batches(
    pages: Sequence[Sequence[Block]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (features, offsets, labels) batches indefinitely from pages with marked-up main text."""
    labelled = ((page, labels_from_markup(page)) for page in pages)
    examples = [
        (featurize_blocks([page]), labels)
        for page, labels in labelled
        if labels is not None
    ]
    while examples:
        indices = rng.integers(len(examples), size=_PAGES_PER_BATCH)
        features, labels = zip(*(_augment_page(*examples[i], rng) for i in indices))
        yield np.concatenate(features), lengths_to_offsets(
            list(map(len, labels))
        ), np.concatenate(labels)


def _augment_page(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly mask a page's role and word features, keeping all of its blocks."""
    features = features.copy()
    roles = features[:, ROLE_COLUMNS]
    roles *= rng.random(roles.shape[1]) >= rng.choice([0, 0, 0.5, 1])
    features[:, WORD_COLUMNS] *= rng.random() >= 0.3
    return features, labels
