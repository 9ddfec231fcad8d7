"""Test helpers for building small input tables and comparing results."""

import datetime as dt
import math
import re
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillwatch.jobs import SQL_AS_OF, get_default_parameters, equivalent_sql
from tillwatch.sources.schemas import SCHEMAS

_COLUMN_PATTERN = r"(\w+) (\w+)(?:\((\d+),(\d+)\))?"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}

# Default values for non-nullable columns, used when a test doesn't specify them.
_DEFAULTS = {
    "order_date": "2023-01-01",
    "product_id": 1,
    "rate_date": "2023-01-01",
    "currency_code": "ZKA",
    "received_at": "2023-11-01",
    "batch_id": 1,
    "ts": "2023-12-04",
    "sql_handle": 1,
    "start_offset": 0,
    "end_offset": -1,
    "elapsed_us": 1,
    "cpu_us": 1,
    "logical_reads": 1,
    "polled_at": "2023-11-02",
    "creation_time": "2023-11-01",
    "execution_count": 1,
    "total_elapsed_us": 1,
    "total_reads": 1,
}


def arrow_schema(table_name):
    fields = []
    for name, type_name, precision, scale in re.findall(
        _COLUMN_PATTERN, SCHEMAS[table_name]
    ):
        decimal_type = precision and pa.decimal128(int(precision), int(scale))
        fields.append((name, decimal_type if precision else _ARROW_TYPES[type_name]))
    return pa.schema(fields)


def _cast_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return dt.date.fromisoformat(value)
    return value


def make_records(columns, *rows):
    """Build a list of dicts from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table. The first column defaults to 1, 2, 3..."""
    for name, rows in tables.items():
        schema = arrow_schema(name)
        records = [
            {**_DEFAULTS, schema.names[0]: n, **row}
            for n, row in enumerate(rows, start=1)
        ]
        columns = [
            [_cast_value(row.get(field.name), field.type) for row in records]
            for field in schema
        ]
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = table_dir / ".draft"
        pq.write_table(pa.table(columns, schema=schema), temp_path)
        temp_path.rename(part_path)
    return str(data_dir)


def run_sql(data_dir, sql):
    """Query the input tables with DuckDB and return the columns (as `name type`) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        type_names = [str(dtype).lower() for dtype in result.types]
        columns = [
            f"{name} {_DUCKDB_TYPES.get(t, t)}"
            for name, t in zip(result.columns, type_names)
        ]
        return columns, result.fetchall()


def sort_rows(rows):
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, with dates, timestamps and decimals as strings."""
    rows = sort_rows(df.select(*columns or df.columns).collect())
    return [
        tuple(str(v) if isinstance(v, (Decimal, dt.date)) else v for v in row)
        for row in rows
    ]


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            math.isclose(a, b, rel_tol=1e-9) if type(a) is type(b) is float else a == b
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_as_of_kwargs(job):
    """Return kwargs that pin a time-dependent job to the `as_of` used by its reference SQL."""
    return {"as_of": SQL_AS_OF} if "as_of" in get_default_parameters(job) else {}


def assert_matches_sql(result_df, job, data_dir):
    """Assert that `result_df` matches the columns, types and rows of the job's reference SQL."""
    expected_columns, expected_rows = run_sql(data_dir, equivalent_sql(job))
    actual_columns = [f"{name} {dtype}" for name, dtype in result_df.dtypes]
    assert (
        actual_columns == expected_columns
    ), f"got {actual_columns}, expected {expected_columns}"
    assert_same_rows(result_df.collect(), expected_rows)


def physical_plan(df):
    """Return the physical plan as a string. After `df.collect()`, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
