"""A homomorphic multiset hash of a text's paragraphs, using only built-in Spark SQL functions.

A paragraph is a non-empty line. Its SHA-512 is split into 128 lanes, with each hex digit mapped to
an odd number from -15 to 15. A text's fingerprint is the sum of its paragraphs' lanes modulo
2 ** 24. It therefore depends on paragraph counts but not on their order, and can be updated
incrementally: inserting or deleting a paragraph doesn't require the rest of the text.

Because the terms are small and zero-centred, the sum is also a random projection of the paragraph
counts, which `fingerprint_similarity` uses to estimate the overlap of two texts. Accidental
collisions are negligible, but the hash is not designed to resist adversarial input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    conv,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillwatch.llm.frames import MIN_ROWS_PER_RANGE, select_id_and_text, text_or_empty
from tillwatch.operators.ranges import RANGE_COLUMN, RangeBounds, unbounded_frame

LANES = 128

_LANE_DIGITS = 6
_MODULUS = 16**_LANE_DIGITS
_DIGITS_PER_WORD = 8


def fingerprint(text: Column) -> Column:
    """Compute a text's lanes as signed integers. Null, empty and newline-only texts give zeros."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    return aggregate(
        transform(paragraphs, lambda paragraph: sha2(paragraph, 512)),
        array_repeat(lit(0).cast("long"), LANES),
        lambda acc, digest: zip_with(acc, _digest_to_lanes(digest), lambda a, b: a + b),
        lambda acc: transform(acc, _wrap_signed),
    )


def insert(lanes: Column, added: Column) -> Column:
    """Return the fingerprint after adding the paragraphs whose fingerprint is `added`."""
    return zip_with(lanes, added, lambda a, b: _wrap_signed(a + b))


def delete(lanes: Column, removed: Column) -> Column:
    """Return the fingerprint after removing the paragraphs whose fingerprint is `removed`."""
    return zip_with(lanes, removed, lambda a, b: _wrap_signed(a - b))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clipped to [0, 1].

    The standard error is below 0.09. Returns 1 for equal fingerprints, and 0 if only one of the
    texts is empty.
    """
    cosine = try_divide(_dot(left, right), sqrt(_dot(left, left) * _dot(right, right)))
    clipped = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(left == right, 1.0).otherwise(clipped)


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a string with six lower-case hex digits per lane."""
    width = lit(_LANE_DIGITS)
    digits = transform(lanes, lambda lane: F.right(F.hex(lane + 2 * _MODULUS), width))
    return lower(array_join(digits, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode the output of `to_hex` back into lanes."""
    lanes = regexp_extract_all(hex_string, lit(f".{{{_LANE_DIGITS}}}"), 0)
    return transform(lanes, lambda lane: _wrap_signed(conv(lane, 16, 10).cast("long")))


def with_fingerprint(docs: DataFrame, output_col: str = "fingerprint") -> DataFrame:
    """Add or replace `output_col` with each text's hex fingerprint. All rows are preserved."""
    return docs.withColumn(output_col, to_hex(fingerprint(text_or_empty())))


def with_next_document(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `text` and `lanes`, plus `next_text` and `next_lanes`.

    Rows are ordered by ascending id, and the last row wraps around to the first; a single row is
    paired with itself. Null ids sort first, and ties are broken by text. Null text is treated as
    empty. Empty input returns no rows. Other columns are ignored.

    The rows are shuffled once, range-partitioned by id. Each range also receives a copy of the next
    range's first row, so that `lead` works across range boundaries.
    """
    df = select_id_and_text(docs).withColumn(
        "place", coalesce("doc_id", lit(-(1 << 63)))
    )
    with_ranges = RangeBounds.sample(df, ["place"], min_rows=MIN_ROWS_PER_RANGE).assign(
        df
    )
    global_window = Window.orderBy(RANGE_COLUMN)
    prev_range = coalesce(
        lag(RANGE_COLUMN).over(global_window),
        F.max(RANGE_COLUMN).over(unbounded_frame(global_window)),
    )
    # Small enough to broadcast: two numbers per range, and at most `MAX_RANGES` ranges.
    range_starts = with_ranges.groupBy(RANGE_COLUMN).agg(F.min("place").alias("place"))
    boundary_rows = (
        df.join(
            broadcast(range_starts.select("place", prev_range.alias(RANGE_COLUMN))),
            "place",
        )
        .groupBy(RANGE_COLUMN)
        .agg(F.min("text").alias("text"))
    )
    range_window = Window.partitionBy(RANGE_COLUMN).orderBy(
        col("place").asc_nulls_last(), "text"
    )
    return (
        with_ranges.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("lanes", fingerprint(col("text")))
        .withColumns(
            {
                f"next_{name}": lead(name).over(range_window)
                for name in ("text", "lanes")
            }
        )
        .filter("place is not null")
        .drop("place", RANGE_COLUMN)
    )


def _digest_to_lanes(digest: Column) -> Column:
    """Parse a paragraph's digest into lanes, eight hex digits at a time."""
    starts = sequence(lit(1), lit(LANES), lit(_DIGITS_PER_WORD))
    words = transform(
        starts,
        lambda pos: conv(substring(digest, pos, _DIGITS_PER_WORD), 16, 10).cast("long"),
    )
    shifts = range(4 * _DIGITS_PER_WORD - 4, -1, -4)

    def unpack_lanes(word: Column) -> Column:
        return array(
            *(shiftright(word, shift).bitwiseAND(15) * 2 - 15 for shift in shifts)
        )

    return flatten(transform(words, unpack_lanes))


def _wrap_signed(value: Column) -> Column:
    half = _MODULUS // 2
    return (pmod(value + half, lit(_MODULUS)) - half).cast("int")


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
