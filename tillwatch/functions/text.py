"""String matching and substring extraction."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import decode, encode, rtrim, substring, when

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.functions.numbers import integer_divide

END_OF_TEXT = -1

_MAX_CODE_UNITS = 2**30 - 2
# Inclusive range of the leading byte of a UTF-16 low surrogate.
_LOW_SURROGATE_RANGE = b"\xdc", b"\xdf"


def matches_like(
    text: ColumnOrName, pattern: str, case_sensitive: bool = False
) -> Column:
    """Match a SQL `LIKE` pattern with no escape character.

    `%` matches any string and `_` any single character. Each segment between two `%` wildcards
    matches its first occurrence atomically, so long strings are never rescanned. Case-insensitive
    matching uses regex flags to avoid making a lowercase copy.
    """
    prefix, *segments = (
        "".join("." if char == "_" else re.escape(char) for char in segment)
        for segment in pattern.split("%")
    )
    middle = "".join(f"(?>.*?{segment})" for segment in segments[:-1])
    suffix = f".*{segments[-1]}" if segments else ""
    flags = "s" if case_sensitive else "siu"
    return as_column(text).rlike(rf"(?{flags})\A{prefix}{middle}{suffix}\z")


def text_length(text: ColumnOrName) -> Column:
    """Return the length in characters, excluding trailing spaces."""
    return F.length(rtrim(text))


def characters(text: ColumnOrName, start: Column, count: Column) -> Column:
    """Return the substring at 1-based positions `start` to `start + count - 1`.

    The range is clamped to the string's bounds, so a start below 1 shortens the result, whereas
    Spark's `substring` would count from the end.
    """
    clamped_start = when(start < 1, 1).otherwise(start)
    length = start.cast("bigint") + count - clamped_start
    return substring(
        text,
        clamped_start.cast("int"),
        when(length < 0, 0).otherwise(length).cast("int"),
    )


def command_text(
    batch_text: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Extract a statement from its batch by byte offsets, as shown in the resource reports.

    By convention, these reports use the halved 0-based offset as a 1-based position, so the slice
    is shifted one character to the left. Use `exact_statement` for the exact text.
    """
    start = as_column(start).cast("bigint")
    end = as_column(end)
    end = when(
        end == END_OF_TEXT, text_length(batch_text).cast("bigint") * 2
    ).otherwise(end)
    return characters(
        batch_text, integer_divide(start, 2), integer_divide(end - start, 2)
    )


def exact_statement(
    batch_text: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Extract the text in the UTF-16 byte range [start, end). Odd offsets are rounded down."""
    return _slice_by_offsets(batch_text, start, end, end_units=0)


def statement_with_terminator(
    batch_text: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Like `exact_statement`, but include the character at the end offset (usually a semicolon)."""
    return _slice_by_offsets(batch_text, start, end, end_units=1)


def _slice_by_offsets(
    text: ColumnOrName, start: ColumnOrName, end: ColumnOrName, end_units: int
) -> Column:
    """Slice by UTF-16 byte offsets, keeping a surrogate pair in the slice where it starts."""
    encoded = encode(text, "UTF-16BE")

    def to_aligned_offset(unit_index: Column) -> Column:
        byte_offset = (
            when(unit_index < 0, 0)
            .when(unit_index > _MAX_CODE_UNITS, _MAX_CODE_UNITS)
            .otherwise(unit_index)
            * 2
        )
        lead_byte = substring(encoded, byte_offset.cast("int") + 1, 1)
        return (
            byte_offset + when(lead_byte.between(*_LOW_SURROGATE_RANGE), 2).otherwise(0)
        ).cast("int")

    is_open_ended = as_column(end) == END_OF_TEXT
    start_byte = to_aligned_offset(integer_divide(start, 2))
    end_byte = to_aligned_offset(
        when(is_open_ended, _MAX_CODE_UNITS).otherwise(
            integer_divide(end, 2) + end_units
        )
    )
    return decode(substring(encoded, start_byte + 1, end_byte - start_byte), "UTF-16BE")
