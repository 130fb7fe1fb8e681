"""Helpers for comparing Spark results with each other and with reference SQL run in DuckDB."""

import math

import duckdb

from claimlens.plain_sql import load_sql
from claimlens.schema import FEEDS, STORED_TABLES


def run_sql_to_arrow(sql, data_dir):
    """Run SQL in DuckDB against the tables in `data_dir` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in STORED_TABLES + FEEDS:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def values(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving order and optionally selecting `columns`."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_values(df, *columns):
    return sorted(
        values(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _rows(table):
    sort_columns = [
        name
        for name, dtype in zip(table.column_names, table.schema.types)
        if dtype != "double"
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and float rounding."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_same_rows(actual, expected):
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(df, query_name, data_dir):
    assert_same_table(df.toArrow(), run_sql_to_arrow(load_sql(query_name), data_dir))


def run_sql_to_rows(sql, data_dir):
    return list(
        zip(*(column.to_pylist() for column in run_sql_to_arrow(sql, data_dir).columns))
    )
