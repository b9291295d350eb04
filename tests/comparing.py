"""Helpers for comparing a DataFrame with a DuckDB query result or another DataFrame."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillfold.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables present in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a small float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            is_close = name in float_columns and None not in (
                actual_value,
                expected_value,
            )
            is_close = is_close and math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            )
            assert actual_value == expected_value or is_close, (
                f"{name} differs:\n{actual.slice(i, 1).to_pylist()}\n"
                f"{expected.slice(i, 1).to_pylist()}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns or df.columns)
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
