"""Helpers for comparing Spark results with DuckDB and reading job output."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows = _split_exact_and_floats(actual, float_cols)
    expected_rows = _split_exact_and_floats(expected, float_cols)
    diff = Counter(exact for exact, _ in actual_rows)
    diff.subtract(exact for exact, _ in expected_rows)
    assert not any(diff.values()), f"extra {list(+diff)[:3]}, missing {list(-diff)[:3]}"
    for (exact, left), (_, right) in zip(actual_rows, expected_rows):
        assert left == right or left == pytest.approx(right, rel=1e-9), (
            exact,
            left,
            right,
        )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and nulls first."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=_nulls_first_key)


def read_saved_text(output_dir: Path) -> str:
    """Concatenate the text of all part files in the batch directories, sorted by path."""
    return "".join(
        file.read_bytes().decode() for file in sorted(output_dir.glob("batch=*/part-*"))
    )


def _split_exact_and_floats(
    table: pa.Table, float_cols: list[str]
) -> list[tuple[str, list]]:
    """Return the rows as sorted (repr of non-float values, list of float values) pairs."""
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns)
    }
    rows = []
    for row in pa.table(columns).to_pylist():
        float_values = [row.pop(name) for name in float_cols]
        rows.append((repr(row), float_values))
    return sorted(rows, key=lambda row: (row[0], _nulls_first_key(row[1])))


def _nulls_first_key(values) -> list[tuple]:
    return [(value is not None, value) for value in values]
