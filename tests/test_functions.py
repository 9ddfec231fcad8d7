import datetime as dt
import hashlib
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, floor, lit

from tillwatch.functions.casts import try_amount, try_date
from tillwatch.functions.dates import (
    INCLUSIVE_DAYS,
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
    months,
    now,
    subtract_days,
)
from tillwatch.functions.draws import portable_uniform, uniform
from tillwatch.functions.money import (
    CONVERT_CURRENCY,
    money_divide,
    scale_amount,
    sum_amounts,
    to_base_currency,
)
from tillwatch.functions.named import SqlFunction
from tillwatch.functions.numbers import integer_divide, whole_mean, wide_sum
from tillwatch.functions.text import (
    characters,
    command_text,
    exact_statement,
    matches_like,
    text_length,
)
from tillwatch.session import session_settings

AMOUNT_PAIR_SCHEMA = "a decimal(19,4), b decimal(19,4)"


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_expression_results(spark, schema, expression, cases):
    """Check an expression against cases given as `(*inputs, expected)` tuples."""
    results = evaluate(spark, schema, [case[:-1] for case in cases], expression)
    assert [(*case[:-1], result) for case, result in zip(cases, results)] == cases


def to_decimal_rows(*rows):
    return [
        tuple(None if value is None else Decimal(value) for value in row)
        for row in rows
    ]


def test_money_division_truncates_toward_zero(spark):
    cases = to_decimal_rows(
        ("2", "3", "0.6666"),
        ("-2", "3", "-0.6666"),
        ("92233720368.5477", "922337203685477.0001", "0"),
        ("999999999999999.9999", "1", "999999999999999.9999"),
        ("89999999999.9999", "0.0001", "899999999999999"),
        (None, "0", None),
        ("1", None, None),
    )
    assert_expression_results(spark, AMOUNT_PAIR_SCHEMA, money_divide("a", "b"), cases)


def test_money_division_is_exact_at_every_magnitude(spark):
    rng = random.Random(5)
    cases = []
    while len(cases) < 3000:
        a, b = (
            rng.choice([1, -1]) * rng.randrange(1, 10 ** rng.randint(1, 19))
            for _ in "ab"
        )
        quotient = int(Fraction(a * 10_000, b))
        if abs(quotient) < 10**19:
            cases.append(
                tuple(Decimal(unscaled).scaleb(-4) for unscaled in (a, b, quotient))
            )
    assert_expression_results(spark, AMOUNT_PAIR_SCHEMA, money_divide("a", "b"), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("amount", "rate", "message"),
    [("100", "0", "zero rate"), ("922337203685477.5807", "0.5", "too large")],
)
def test_money_division_raises_on_zero_rate_or_overflow(
    spark, ansi, amount, rate, message
):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match=message):
            evaluate(
                spark,
                AMOUNT_PAIR_SCHEMA,
                to_decimal_rows((amount, rate)),
                money_divide("a", "b"),
            )


def test_currency_conversion_expression_matches_sql_function(spark):
    CONVERT_CURRENCY.define(spark)
    cases = to_decimal_rows(("100", None, "100"), ("100", "4", "25"), (None, "4", None))
    assert_expression_results(
        spark, AMOUNT_PAIR_SCHEMA, to_base_currency("a", "b"), cases
    )
    assert_expression_results(
        spark, AMOUNT_PAIR_SCHEMA, CONVERT_CURRENCY("a", "b"), cases
    )


def test_scaling_rounds_half_away_from_zero(spark):
    cases = to_decimal_rows(
        ("0.0001", "1.5", "0.0002"), ("-0.0001", "1.5", "-0.0002"), (None, "2", None)
    )
    assert_expression_results(spark, AMOUNT_PAIR_SCHEMA, scale_amount("a", "b"), cases)


def test_integer_division(spark):
    cases = [
        (7, 2, 3),
        (-7, 2, -3),
        (7, 0, None),
        (None, 2, None),
        (2**63 - 1, 1, 2**63 - 1),
    ]
    assert_expression_results(
        spark, "a bigint, b bigint", integer_divide("a", "b"), cases
    )


def test_sum_and_mean_avoid_bigint_overflow(spark):
    numbers = [2**63 - 1, 2**63 - 2, 2**62, -5]
    df = spark.createDataFrame([(n,) for n in [*numbers, None]], "n bigint")
    aggregates = (wide_sum("n"), whole_mean("n"))
    assert tuple(df.agg(*aggregates).first()) == (sum(numbers), sum(numbers) // 4)
    assert tuple(df.filter("n is null").agg(*aggregates).first()) == (None, None)


def test_sum_amounts_is_exact(spark):
    df = spark.createDataFrame(
        to_decimal_rows(["9999999999.99"], ["-0.01"], [None]), "a decimal(12,2)"
    )
    assert df.agg(sum_amounts("a")).first()[0] == Decimal("9999999999.98")


def test_inclusive_days(spark):
    INCLUSIVE_DAYS.define(spark)
    assert (
        spark.sql("select inclusive_days('2018-01-01', '2018-12-31')").first()[0] == 365
    )
    cases = [
        ("2023-03-12 02:30", "2023-03-12 23:00", 1),
        ("2023-01-01 23:59", "2023-01-02 00:01", 2),
        ("2023-01-02", "2023-01-01", 0),
        ("2023-01-05", "2023-01-01", -3),
        ("2023-01-01", None, None),
    ]
    assert_expression_results(
        spark, "a string, b string", INCLUSIVE_DAYS("a", "b"), cases
    )


def test_months_returns_numbers_and_names_in_order(spark):
    rows = [tuple(row) for row in months(spark).collect()]
    assert [number for number, _ in rows] == list(range(1, 13))
    assert (rows[0], rows[8], rows[11]) == (
        (1, "January"),
        (9, "September"),
        (12, "December"),
    )


def test_sql_function_can_be_replaced_and_dropped(spark):
    for factor in (2, 3):
        function = SqlFunction("scaled", "n int", "int", f"n * {factor}")
        function.define(spark)
        assert spark.sql("select scaled(5)").first()[0] == 5 * factor
    function.drop(spark)
    function.drop(spark)
    with pytest.raises(AnalysisException):
        spark.sql("select scaled(5)")


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_timestamp = timestamp_literal("2023-03-12 02:30:00.000001")
    df = spark.range(1).select(
        from_epoch_micros(epoch_micros(dst_gap_timestamp)),
        epoch_micros(timestamp_literal("1969-12-31 23:59:59")),
        subtract_days(timestamp_literal(dt.datetime(2023, 3, 12, 12)), lit(0.5)),
    )
    assert tuple(df.first()) == (
        dt.datetime(2023, 3, 12, 2, 30, 0, 1),
        -1_000_000,
        dt.datetime(2023, 3, 12),
    )


def test_now_returns_current_time_in_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        session_time = dt.datetime.fromisoformat(now(spark)).replace(tzinfo=dt.UTC)
    assert abs(session_time - dt.datetime.now(dt.UTC)) < dt.timedelta(minutes=1)


@pytest.mark.parametrize(
    "pattern",
    ["%ab%", "a_b", "%", "", "a%b%a", "_%_", "%a.b", "(a)%", "%\\%", "É%", "%%b_"],
)
def test_matches_like_agrees_with_builtin_like_and_ilike(spark, pattern):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aAb.()\\é📦\n", k=rng.randint(0, 5))) for _ in range(3000)
    ]
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    text = col("text")
    escaped = pattern.replace("\\", "\\\\")
    matches_builtin = matches_like(text, pattern).eqNullSafe(text.ilike(escaped))
    matches_builtin &= matches_like(text, pattern, case_sensitive=True).eqNullSafe(
        text.like(escaped)
    )
    assert df.filter(~matches_builtin).collect() == []


def test_length_ignores_only_trailing_spaces(spark):
    cases = [("ab  ", 2), (" a\t", 3), ("📦 ", 1), ("  ", 0), (None, None)]
    assert_expression_results(spark, "text string", text_length("text"), cases)


def test_substring_start_below_one_reduces_length(spark):
    cases = [
        (1, 3, "abc"),
        (0, 3, "ab"),
        (-1, 3, "a"),
        (5, 9, "ef"),
        (2, -1, ""),
        (None, 1, None),
    ]
    assert_expression_results(
        spark, "a int, n int", characters(lit("abcdef"), col("a"), col("n")), cases
    )


def test_command_text_starts_one_character_before_exact_statement(spark):
    schema = "text string, a int, b int"
    command_cases = [
        ("abcdef", 0, -1, "abcde"),
        ("abcdef", 4, 10, "bcd"),
        ("ab  ", 2, -1, "a"),
    ]
    assert_expression_results(
        spark, schema, command_text("text", "a", "b"), command_cases
    )
    statement_cases = [
        ("abcdef", 0, -1, "abcdef"),
        ("abcdef", 4, 10, "cde"),
        ("📦;go", 6, -1, "go"),
    ]
    assert_expression_results(
        spark, schema, exact_statement("text", "a", "b"), statement_cases
    )


def test_exact_statement_does_not_split_surrogate_pairs(spark):
    text = "a📦b📦"
    cases = [
        (0, -1, text),
        (2, 8, "📦b"),
        (3, 9, "📦b"),
        (0, 4, "a📦"),
        (4, -1, "b📦"),
        (8, 10, "📦"),
    ]
    cases += [
        (-6, 2, "a"),
        (6, 2, ""),
        (99, -1, ""),
        (0, 2**31 - 1, text),
        (None, 2, None),
    ]
    assert_expression_results(
        spark, "a int, b int", exact_statement(lit(text), "a", "b"), cases
    )


def test_try_date_accepts_only_valid_iso_dates(spark):
    leap_day = dt.date(2024, 2, 29)
    valid = [
        "2024-02-29",
        "  2024-02-29 ",
        "2024-02-29T00:00:00",
        "2024-02-29 23:59:59.999",
    ]
    invalid = ["", "2023-02-29", "1752-12-31", "2024-02", "29/02/2024", "2024-02-29\n"]
    invalid += [
        f"2024-02-29 {time}" for time in ("24:00:00", "noon", "10:00", "10:00:00.1234")
    ]
    cases = [(text, leap_day) for text in valid] + [(text, None) for text in invalid]
    assert_expression_results(spark, "text string", try_date("text"), cases)


def test_try_amount_rounds_using_decimal_representation(spark):
    cases = [
        (1.005, Decimal("1.01")),
        (-2.675, Decimal("-2.68")),
        (9999999999.994, Decimal("9999999999.99")),
        (9999999999.995, None),
        (float("inf"), None),
        (float("nan"), None),
    ]
    assert_expression_results(spark, "amount double", try_amount("amount"), cases)


def test_random_values_are_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(100_000).withColumns(
        {seed: uniform("id", seed) for seed in "ab"}
    )
    bin_counts = dict(samples_df.groupBy(floor(col("a") * 10)).count().collect())
    assert sorted(bin_counts) == list(range(10))
    assert all(abs(count - 10_000) < 500 for count in bin_counts.values())
    assert abs(samples_df.corr("a", "b")) < 0.02


def test_portable_uniform_is_reproducible_outside_spark(spark):
    millionths = int(hashlib.md5(b"7:m").hexdigest()[:8], 16) % 1_000_000
    assert_expression_results(
        spark,
        "key int",
        portable_uniform("key", "m"),
        [(7, Decimal(millionths).scaleb(-6))],
    )
