"""Extract table and column references from SQL statements.

Extraction uses regular expressions rather than a parser. It covers the common forms of SELECT,
INSERT, UPDATE, DELETE and MERGE, and doesn't resolve views or dynamic SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    arrays_zip,
    btrim,
    col,
    exists,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from tillwatch.functions import ColumnOrName

# SQL keywords that are never treated as an alias or a column name.
_KEYWORDS = """
    all and any apply as asc begin between by case cross declare default delete desc distinct else
    end escape except exec execute exists fetch for from full group having if in inner insert
    intersect into is join left like matched merge next not null offset on only option or order
    outer output over partition percent pivot return right rows select set table then ties top
    truncate union unpivot update using values when where while with""".split()

# Keywords that precede a table name.
_WRITE_VERBS = (
    "insert into|insert|delete from|delete|merge into|merge|update|truncate table|into"
)
_READ_VERBS = "(?<!distinct |next )from|join|apply|using"

# Matching stops at the next `[` or `]`, so unclosed brackets can't cause quadratic run time.
_BRACKETED = r"\[[^\[\]]*+\]"
_WORD = r"[\p{L}_][\p{L}\d_$]*+"
_WORD_START = r"(?<![\p{L}\d_$@#.\]])"
_NOT_KEYWORD = rf"(?!(?:{'|'.join(_KEYWORDS)})(?![\p{{L}}\d_$]))"
_IDENTIFIER_PART = rf"(?:{_BRACKETED}|{_WORD})"
_QUALIFIED_NAME = rf"{_NOT_KEYWORD}{_IDENTIFIER_PART}(?:\.++{_IDENTIFIER_PART})*+"

_COMMENT = r"--[^\r\n]*+|/\*.*?(?:\*/|\z)"
_QUOTED_OR_COMMENT = rf"(?s)({_BRACKETED})|(?:\bn)?(')[^']*+'|{_COMMENT}"
# Group 1 captures everything before a list of literals, consuming bracketed identifiers whole.
_LITERALS = (
    rf"(?s)\G((?:{_BRACKETED}|[^\['\d]++|(?!'|{_WORD_START}\d).)*+)"
    r"(?:'|\d[\d.]*+)(?:[\s,]*+(?:'|\d[\d.]*+))*+"
)
_HINTS = (
    r" ?\b(?:option ?\((?:[^()]++|\([^()]*+\))*+\)|with ?\((?:[^()]++|\([^()]*+\))*+\))"
)

# Capture groups: the verb (empty after a comma), the name, an opening parenthesis, and the alias.
_TABLE = (
    rf"(?:{_WORD_START}({_WRITE_VERBS}|{_READ_VERBS}) |\G(?!\A) ?, ?)"
    rf"([@#]*+{_QUALIFIED_NAME})(?:( ?\()|(?: as)? {_NOT_KEYWORD}({_WORD}))?"
)
_COMPARED_COLUMN = (
    rf"{_WORD_START}({_QUALIFIED_NAME})(?: ?[<>]?=| ?[<>]| between| in ?\()[ -]*+[?@]"
)
_COLUMN = rf"{_WORD_START}(?<!\bas )({_QUALIFIED_NAME})(?! ?\(|\.)"

NAMED_SUBQUERY = (
    rf"(?:{_WORD_START}with |, ?)({_IDENTIFIER_PART}) ?(?:\([^()]*+\) ?)?as ?\("
)
AGGREGATION = r"\b(?:group by\b|(?:sum|avg|count|min|max) ?\()"


def parameterize_sql(statement: ColumnOrName) -> Column:
    """Lowercase a statement, strip comments and hints, and replace literals with `?`."""
    return btrim(
        regexp_replace(_normalize_keeping_hints(statement), _HINTS, ""), lit(" ;")
    )


def has_hints(statement: ColumnOrName) -> Column:
    """Check whether a statement has any query or table hint outside comments and literals."""
    return _normalize_keeping_hints(statement).rlike(_HINTS)


def extract_used_hints(statement: ColumnOrName) -> Column:
    """Extract distinct uppercased names from `USE HINT` clauses outside comments and literals."""
    without_comments = regexp_replace(
        statement, rf"(?s)({_BRACKETED}|'[^']*+')|{_COMMENT}", " $1"
    )
    clause_pattern = (
        rf"(?i){_BRACKETED}|'[^']*+'|{_WORD_START}use\s++hint\s*+\(([^()]*+)\)"
    )
    hint_lists = array_join(
        regexp_extract_all(without_comments, lit(clause_pattern)), " "
    )
    return array_distinct(regexp_extract_all(upper(hint_lists), lit("'([^']*+)'")))


def normalize_sql(text: ColumnOrName) -> Column:
    """Lowercase SQL, collapse whitespace, and strip comments, string literals and square brackets.

    Unlike `parameterize_sql`, this keeps numbers and hints and removes whitespace around dots.
    """
    code = regexp_replace(
        lower(text), rf"(?s)({_BRACKETED})|'[^']*+'|{_COMMENT}", " $1 "
    )
    return regexp_replace(regexp_replace(code, r"[\s\[\]]++", " "), r" \. ?|\. ", ".")


def _normalize_keeping_hints(statement: ColumnOrName) -> Column:
    code = regexp_replace(lower(statement), _QUOTED_OR_COMMENT, " $1$2")
    code = regexp_replace(regexp_replace(code, _LITERALS, "$1?"), r"\s++", " ")
    return replace(code, lit(". ["), lit(".["))


def _extract_matches(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from every match, stripping any brackets that quote identifiers."""
    matches = regexp_extract_all(text, lit(pattern), group)
    return transform(matches, lambda name: translate(name, "[]", ""))


def _classify_table_reference(phrase: Column) -> Column:
    name = phrase["name"]
    is_written = phrase["verb"].isin(_WRITE_VERBS.split("|"))
    kind = (
        when(name.startswith("@"), "variable")
        .when(name.startswith("#"), "temporary")
        .when(name.startswith("sys."), "system")
        .when((phrase["call"] != "") & ~is_written, "function")
        .otherwise("stored")
    )
    return phrase.withField("kind", kind).withField("written", is_written)


def has_table_variable() -> Column:
    """Check whether `code` (from `parameterize_sql`) reads or writes a table variable."""
    return exists(
        _extract_matches("code", _TABLE, 2), lambda name: name.startswith("@")
    )


def extract_table_references(statements: DataFrame) -> DataFrame:
    """Return one row per distinct table in each statement's `code` (from `parameterize_sql`).

    Adds `table_name`; `table_kind` ('stored', 'variable', 'temporary', 'function' or 'system');
    `is_read` and `is_written`; the table's `aliases`; and the statement's `table_count` and
    `stored_count`. CTEs and aliases aren't counted as tables.
    """
    groups = enumerate(("verb", "name", "call", "alias"), start=1)
    matches = arrays_zip(
        *(
            _extract_matches("code", _TABLE, group).alias(field)
            for group, field in groups
        )
    )
    tables_expr = """array_distinct(transform(
        filter(mentions, m -> not array_contains(subqueries, m.name)
            and not exists(mentions, other -> other.alias = m.name and other.name != m.name)),
        m -> struct(m.name as table_name, m.kind as table_kind)))"""
    table_refs_expr = "filter(mentions, m -> m.name = table_name)"
    is_written_expr = (
        "m.written and (m.name = table_name or array_contains(aliases, m.name))"
    )
    return (
        statements.withColumn("mentions", transform(matches, _classify_table_reference))
        .withColumn("subqueries", _extract_matches("code", NAMED_SUBQUERY))
        .selectExpr("*", f"{tables_expr} as tables")
        # A plain `inline` would make the optimizer repeat every regex search in an inferred filter.
        .selectExpr("*", "inline_outer(tables)")
        .filter("table_name is not null")
        .selectExpr("*", f"{table_refs_expr}.alias as aliases")
        .selectExpr(
            "* except (mentions, subqueries, tables)",
            f"array_contains({table_refs_expr}.written, false) as is_read",
            f"exists(mentions, m -> {is_written_expr}) as is_written",
            "size(tables) as table_count",
            "size(filter(tables, t -> t.table_kind = 'stored')) as stored_count",
        )
    )


def _resolve_table_columns(column_names: Column) -> Column:
    """Return the sorted, distinct column names that belong to this row's table, without qualifiers.

    An unqualified name is attributed only if the statement has exactly one stored table.
    """

    def strip_qualifier(name: Column) -> Column:
        return substring_index(name, ".", -1)

    def belongs_to_table(name: Column) -> Column:
        qualifier = substring_index(substring_index(name, ".", -2), ".", 1)
        table_qualifiers = array_append("aliases", strip_qualifier(col("table_name")))
        return when(
            name.contains("."), array_contains(table_qualifiers, qualifier)
        ).otherwise(col("stored_count") == 1)

    return array_sort(
        array_distinct(
            transform(F.filter(column_names, belongs_to_table), strip_qualifier)
        )
    )


def predicate_columns() -> Column:
    """Return the columns a WHERE clause compares to a value, per `extract_table_references` row."""
    where_clause = regexp_extract("code", rf"(?s){_WORD_START}where\b(.*)", 1)
    return _resolve_table_columns(_extract_matches(where_clause, _COMPARED_COLUMN))


def referenced_columns() -> Column:
    """Return all referenced columns of the table in each `extract_table_references` row."""
    without_tables = regexp_replace(
        regexp_replace("code", _TABLE, " "), NAMED_SUBQUERY, " "
    )
    return _resolve_table_columns(_extract_matches(without_tables, _COLUMN))
