"""Helpers for comparing Spark results with DuckDB results and with each other."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def run_sql(sql, data_dir, **dataframes):
    """Run `sql` in DuckDB over the tables in `data_dir` and the given Spark DataFrames, and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def sql_row(sql, data_dir, **dataframes):
    (row,) = run_sql(sql, data_dir, **dataframes).to_pylist()
    return tuple(row.values())


def sorted_rows(df, *columns):
    """Collect the DataFrame's rows as a sorted list of tuples."""
    return sorted(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` has the same columns and rows as the SQL result, ignoring order and floating-point rounding."""
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in sort_cols]
    actual, expected = (
        actual.sort_by(sort_keys).to_pydict(),
        expected.sort_by(sort_keys).to_pydict(),
    )
    for name, values in expected.items():
        if name in float_cols:
            values = [
                None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)
                for value in values
            ]
        assert actual[name] == values, name
