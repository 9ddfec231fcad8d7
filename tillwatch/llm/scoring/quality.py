"""Text quality scoring with a rule ensemble over text statistics, evaluated entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    explode_outer,
    greatest,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    size,
    split,
    struct,
)

from tillwatch.llm.frames import sample_labelled_texts, text_or_empty
from tillwatch.llm.scoring.rules import RuleEnsemble, fit_rule_ensemble

# Very common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that for it with as was on
    der die und den von zu das mit sich des auf ist ein nicht
    le la les de et un une du est pour dans que qui en
    el los las y del por con para se no al su
""".split()

_COUNTED_CHARACTERS = {
    "spaces": r"\s",
    "capitals": r"\p{Lu}",
    "digits": r"\d",
    "stops": r"[.,;:]",
    "outcries": r"[!?]",
    "symbols": r"[^\p{L}\s\d.,;:!?]",
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 1.0,
) -> RuleEnsemble:
    """Fit a rule ensemble to documents that `labels` (`doc_id`, `label`) marks good (1) or bad (0).

    Only text statistics are collected to the driver, for at most `max_labelled` documents. Null ids
    and labels are ignored, and duplicate ids count once. If the sample is empty or has a single
    class, all texts get the same score.
    """
    labelled_df = sample_labelled_texts(docs, labels, max_labelled)
    sample = (
        _with_statistics(labelled_df)
        .select("row.label", "statistics.*")
        .toArrow()
        .to_pandas()
    )
    sample = sample.sort_values(list(sample.columns))
    targets = sample.pop("label").to_numpy(float)
    return fit_rule_ensemble(
        sample.to_numpy(float), sample.columns, targets, trees, depth, penalty
    )


def with_quality(
    docs: DataFrame, model: RuleEnsemble, name: str = "score"
) -> DataFrame:
    """Add or replace column `name` with the probability that each document is good quality.

    The score depends only on the full text, so duplicates get the same score. Null is treated as
    empty text, whose statistics are all zero. Preserves all rows and other columns, and does not
    shuffle.
    """
    scored_row = col("row").withField(f"`{name}`", model.probability(col("statistics")))
    return _with_statistics(docs).select(scored_row.alias("row")).select("row.*")


def _with_statistics(docs: DataFrame) -> DataFrame:
    """Return two struct columns: the original `row` and its text `statistics`."""
    text = text_or_empty()
    parts = struct(
        text.alias("text"),
        array_remove(split(text, r"\s+"), "").alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
    )
    return (
        docs.select(struct("*").alias("row"), _prevent_inlining(parts).alias("parts"))
        .select("row", _prevent_inlining(_compute_counts(col("parts"))).alias("counts"))
        .select(
            "row", _prevent_inlining(_compute_ratios(col("counts"))).alias("statistics")
        )
    )


def _prevent_inlining(expr: Column) -> Column:
    """Stop Catalyst from inlining an expensive expression into each rule of a downstream filter."""
    return explode_outer(array(expr))


def _compute_counts(parts: Column) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    counts = {
        "characters": length(text),
        "words": size(words),
        "distinct_words": size(array_distinct(words)),
        "function_words": size(F.filter(words, lambda word: word.isin(FUNCTION_WORDS))),
        "lines": size(lines),
        "distinct_lines": size(array_distinct(lines)),
        "closed_lines": size(F.filter(lines, lambda line: line.endswith("."))),
    }
    for name, pattern in _COUNTED_CHARACTERS.items():
        counts[name] = regexp_count(text, lit(pattern))
    return struct(*(count.cast("double").alias(name) for name, count in counts.items()))


def _compute_ratios(counts: Column) -> Column:
    def safe_divide(numerator: Column, denominator_field: str) -> Column:
        return numerator / greatest(counts[denominator_field], lit(1))

    ratios = {
        "words": counts["words"],
        "word_length": safe_divide(counts["characters"] - counts["spaces"], "words"),
        "line_length": safe_divide(counts["words"], "lines"),
        "distinct_word_share": safe_divide(counts["distinct_words"], "words"),
        "vocabulary_growth": log1p(counts["distinct_words"]) / log(2 + counts["words"]),
        "function_word_share": safe_divide(counts["function_words"], "words"),
        "distinct_line_share": safe_divide(counts["distinct_lines"], "lines"),
        "closed_line_share": safe_divide(counts["closed_lines"], "lines"),
        "capital_share": safe_divide(counts["capitals"], "characters"),
        "digit_share": safe_divide(counts["digits"], "characters"),
        "stops_per_word": safe_divide(counts["stops"], "words"),
        "outcries_per_word": safe_divide(counts["outcries"], "words"),
        "symbols_per_word": safe_divide(counts["symbols"], "words"),
    }
    return struct(*(ratio.alias(name) for name, ratio in ratios.items()))
