"""Helpers for collecting and comparing Spark and DuckDB results as plain Python values."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from radiolog import catalog
from radiolog.sources.tables import SCHEMAS


def to_arrow(df: DataFrame) -> pa.Table:
    """Collect rows in order as an Arrow table, with UTC timestamps regardless of the session time zone."""
    table = df.toArrow()
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_dicts(df: DataFrame) -> list[dict]:
    return to_arrow(df).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns or row) for row in collect_dicts(df)]


def values(df: DataFrame, column: str) -> list:
    return [row[column] for row in collect_dicts(df)]


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query_name: str) -> None:
    assert_same_rows(to_arrow(df), run_sql(data_dir, catalog.build_sql(query_name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects the result.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == [
        actual_type if pa.types.is_list(expected_type) else expected_type
        for actual_type, expected_type in zip(
            actual.schema.types, expected.schema.types, strict=True
        )
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    ordered_columns = sorted(
        table.columns, key=lambda column: pa.types.is_float64(column.type)
    )
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in ordered_columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=repr
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
