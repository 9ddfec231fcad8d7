"""Find calls to the catalog's scalar functions and identify those that are never inlined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_extract_all,
    substring_index,
    transform,
    when,
)

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.functions.text import statement_with_terminator
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranges import RangeBounds
from tillwatch.plans.texts.batches import fold_case
from tillwatch.plans.texts.mentions import normalize_sql, extract_used_hints
from tillwatch.sources.executions import STATEMENT_KEY, executions_by
from tillwatch.sources.inputs import read_table
from tillwatch.sources.scratch import stage

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_$#@]"
NO_INLINING_HINTS = ("DISABLE_TSQL_SCALAR_UDF_INLINING", "CALL_PER_ROW")

# Keywords that end a GROUP BY clause by starting a later clause or a new statement.
_CLAUSE_TERMINATORS = """
    having window order option for union except intersect
    select insert update delete merge declare set if while begin return exec execute print
""".split()
_WORD = f"{WORD_CHARACTER}++"
# Only group 1 is extracted, so the name in a function's own header is skipped.
_TOKEN = (
    rf"(?<!{WORD_CHARACTER}|\.)function {_WORD}(?:\.{_WORD})*+"
    rf"|([();]|(?<!{WORD_CHARACTER}|\.)(?:{_WORD}(?:\.{_WORD}){{1,2}}+(?= ?\()"
    rf"|(?:group by|{'|'.join(_CLAUSE_TERMINATORS)})(?!{WORD_CHARACTER}|\.)))"
)
# `depth` is the parenthesis depth within the outermost open GROUP BY, and is null outside one.
_GROUPED_CALLS = """aggregate(
    tokens,
    struct(int(null) as depth, cast(array() as array<string>) as names),
    (state, token) -> struct(
        case
            when token = 'group by' then ifnull(state.depth, 0)
            when token = '(' then state.depth + 1
            when token = ')' then nullif(state.depth, 0) - 1
            when token = ';' then null
            when token = '' or contains(token, '.') then state.depth
            else nullif(state.depth, 0)
        end as depth,
        if(state.depth >= 0 and contains(token, '.'), state.names || array(token), state.names)
            as names),
    state -> state.names)"""


def function_calls(df: DataFrame, text_col: str, objects: DataFrame) -> DataFrame:
    """Return one row per input row and scalar function in `objects` that its text calls.

    Drops `text_col` and adds the function's `object_id`, `call_sites` and `group_by_sites` (call
    sites inside a GROUP BY clause). A call is `schema.name(`, ignoring case and whitespace,
    optionally bracket-quoted or qualified with a database name. `df` must have a `sql_handle`,
    which is used to partition the callers of a frequently called function to avoid join skew.
    """
    matches = regexp_extract_all(fold_case(normalize_sql(text_col)), lit(_TOKEN))
    tokens = transform(matches, lambda token: substring_index(token, ".", -2))
    names_expr = "array_distinct(filter(tokens, token -> contains(token, '.')))"
    calls = stage(
        df.withColumn("tokens", tokens).selectExpr("*", f"{_GROUPED_CALLS} as grouped")
        # A plain `explode` would make the optimizer repeat the regex search in an inferred filter.
        .selectExpr("*", f"explode_outer({names_expr}) as name")
        .filter("name is not null")
        .selectExpr(
            f"* except (`{text_col}`, tokens, grouped)",
            "bigint(size(filter(tokens, token -> token = name))) as call_sites",
            "bigint(size(filter(grouped, token -> token = name))) as group_by_sites",
        ),
        "called-names",
    )
    functions = objects.filter("object_type = 'scalar_function'").select(
        "object_id",
        fold_case(concat_ws(".", "schema_name", "object_name")).alias("name"),
    )
    bounds = RangeBounds.sample(calls, ["sql_handle"], ["name"])
    return lookup_join(calls, functions, bounds).drop("name")


def uninlined_function_calls(
    spark: SparkSession,
    data_dir: str,
    hints: Sequence[str] = NO_INLINING_HINTS,
    inlining_level: int = 150,
) -> DataFrame:
    """Find scalar function calls that aren't inlined even if the function is inlineable.

    Returns one row per executed statement and called function. No execution is inlined if the
    statement is `hinted` with one of `hints` or makes the call inside a GROUP BY clause. Otherwise,
    only executions at a compatibility level below `inlining_level` count as uninlined.
    """
    is_old_level = col("compat_level") < inlining_level
    costs = (
        executions_by(
            read_table(spark, data_dir, "exec_log"),
            STATEMENT_KEY,
            "compat_level",
            "cpu_us",
        )
        .groupBy(*STATEMENT_KEY)
        .agg(
            count("*").alias("runs"),
            F.sum("cpu_us").alias("cpu_us"),
            count_if(is_old_level).alias("old_runs"),
            sum_or_zero(when(is_old_level, col("cpu_us"))).alias("old_cpu_us"),
        )
    )
    blocking_hints = lit([hint.upper() for hint in hints]).cast("array<string>")
    text = statement_with_terminator("batch_text", "start_offset", "end_offset")
    statements = (
        costs.join(read_table(spark, data_dir, "statement_text"), "sql_handle")
        .select(*costs.columns, text.alias("statement"))
        .withColumn(
            "hinted", arrays_overlap(extract_used_hints("statement"), blocking_hints)
        )
    )
    calls = function_calls(
        statements, "statement", read_table(spark, data_dir, "catalog_objects")
    )
    return calls.selectExpr(
        *STATEMENT_KEY,
        "object_id",
        "call_sites",
        "group_by_sites",
        "hinted",
        "runs",
        "if(hinted or group_by_sites > 0, runs, old_runs) as uninlined_runs",
        "if(hinted or group_by_sites > 0, cpu_us, old_cpu_us) as uninlined_cpu_us",
    )
