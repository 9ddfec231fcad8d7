import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tillwatch.llm.corpus import TOKENIZER_FILE, open_encoder
from tillwatch.sources.scratch import stage

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    return stage(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), "odd-docs")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return stage(odd_docs.limit(0), "no-docs")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encoder(spark):
    return open_encoder(spark)


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a function that encodes a full text to token ids using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_texts(spark, small_dir):
    """Map `doc_id` to text for the smallest sample corpus, in ascending id order."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    return dict(sorted(docs.collect()))
