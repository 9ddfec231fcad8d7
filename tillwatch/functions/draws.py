"""Deterministic, hash-based pseudorandom numbers.

Each value depends only on its key and seed. Unlike `rand()`, it is stable across repartitioning
and task retries.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tillwatch.functions import ColumnOrName, as_column

_DOUBLE_BITS = 53


def uniform(key: ColumnOrName, seed: str) -> Column:
    """Return a uniform double in [0, 1) that is cheap enough to compute for every row."""
    bits = shiftrightunsigned(xxhash64(lit(seed), key), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def portable_uniform(key: ColumnOrName, seed: str) -> Column:
    """Return a decimal(6,6) in [0, 1) that any system can reproduce from the MD5 of `key:seed`."""
    digest = md5(concat(as_column(key).cast("string"), lit(f":{seed}")))
    millionths = conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 1_000_000
    return (millionths * Decimal("0.000001")).cast("decimal(6,6)")
