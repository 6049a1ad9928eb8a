"""Helpers for comparing results regardless of row order."""

import math
from collections import defaultdict

from tallyweir.catalog import load_reference_sql


def collect_rows(df):
    """Return a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def query_reference_rows(duckdb_conn, name):
    """Run the named reference SQL query in DuckDB and return its rows."""
    return duckdb_conn.sql(load_reference_sql(name)).to_arrow_table().to_pylist()


def group_by_key(rows, *keys):
    """Group rows by `keys`, preserving input order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_float_values = [str(value) for value in values if not isinstance(value, float)]
    return non_float_values, [value for value in values if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference(df, duckdb_conn, name):
    """Assert that `df` has the same columns, types and rows as the named reference SQL query."""
    actual = df.toArrow()
    expected = duckdb_conn.sql(load_reference_sql(name)).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
