"""Synthetic documents for testing the corpus operators."""

import random
import zlib

import numpy as np
from pyspark.sql.functions import lit

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """row key keys digest identity place block score parts counts statistics rate pos copies
    label node class part tie ids start length offset owner lanes found _range _salt""".split()


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


LONG_TEXT = "\n".join(generate_text(line, 100) for line in range(1500))
SHARED_TEXT = generate_text("shared", 60)
EDGE_CASE_ROWS = [
    (-(2**63), SHARED_TEXT),
    (0, None),
    (1, ""),
    (2, " \t\r\n"),
    (3, LONG_TEXT),
    (4, "Twice É 📦"),
    (4, "Twice É 📦"),
    (5, "one id"),
    (5, "two texts"),
    (None, "no id\x00 at all"),
    (None, SHARED_TEXT),
    (2**63 - 1, "tWICE É 📦"),
]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from `(doc_id, text)` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()
