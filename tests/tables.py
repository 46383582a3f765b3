"""Helpers for comparing a job's output with the result of its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from cinderband.expected import expected_sql


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.sql(f"create view {table_path.stem} as select * from '{source}'")
        return conn.sql(query).to_arrow_table()


def get_expected_rows(data_dir, query_name):
    """Run the named reference query and return its rows as dictionaries."""
    return run_sql(data_dir, expected_sql(query_name)).to_pylist()


def assert_matches_sql(df, data_dir, query_name):
    assert_tables_equal(df.toArrow(), run_sql(data_dir, expected_sql(query_name)))


def assert_tables_equal(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    got = _sorted_rows(actual)
    want = _sorted_rows(expected)
    for got_row, want_row in zip(got, want, strict=False):
        assert all(
            map(_values_match, actual.column_names, got_row, want_row)
        ), f"{got_row} != {want_row}"
    assert len(got) == len(want)


def _sorted_rows(table):
    columns = [
        (x.cast(pa.timestamp("us")) if pa.types.is_timestamp(x.type) else x).to_pylist()
        for x in table.columns
    ]

    def exact_values_first(row):
        exact = [repr(x) for x in row if not isinstance(x, float)]
        return exact, [x for x in row if isinstance(x, float)]

    return sorted(zip(*columns, strict=True), key=exact_values_first)


def _values_match(column, got, want):
    if isinstance(got, float) and isinstance(want, float):
        # Northings have nanometre precision, so area error is about 1 nm times the perimeter.
        return math.isclose(
            got, want, rel_tol=2e-12, abs_tol=1e-4 if column == "area_m2" else 1e-6
        )
    return got == want
