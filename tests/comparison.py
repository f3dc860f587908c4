"""Helpers for comparing Spark results with DuckDB results and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.plain_sql import render_sql_statement
from ledgerloom.sources.schemas import TABLE_SCHEMAS


def create_duckdb_connection(
    source: str | Path, **results: DataFrame
) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with the source tables and the Spark ``results`` as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def assert_matches_named_sql(df: DataFrame, source: str | Path, name: str) -> None:
    """Assert that ``df`` matches the DuckDB result of the library's plain SQL statement ``name``."""
    assert_matches_inline_sql(df, source, render_sql_statement(name))


def assert_matches_inline_sql(df: DataFrame, source: str | Path, sql: str) -> None:
    assert_same_rows(
        df.toArrow(), create_duckdb_connection(source).sql(sql).to_arrow_table()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_column, expected_column = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-9,
                err_msg=field.name,
            )
        elif not actual_column.equals(expected_column):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(zip(actual_column, expected_column))
                if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]
