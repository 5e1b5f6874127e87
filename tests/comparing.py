"""Helpers for comparing DataFrames with DuckDB results and expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"memory_limit": "8GB", "temp_directory": ""})
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
        )
    return connection


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return 1, round(value, 6)
    return (0, 0) if value is None else (1, value)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, nulls first."""
    return sorted((tuple(row) for row in rows), key=_sort_key)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame and sort its rows with `sort_rows`."""
    return sort_rows(df.collect())


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, with a relative tolerance of 1e-9 for doubles."""
    actual = (
        collect_sorted(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    )
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _to_python_rows(table: pa.Table):
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return zip(*(column.to_pylist() for column in columns))


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same schema and rows as DuckDB's result for `sql` on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(_to_python_rows(actual), _to_python_rows(expected))


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all part files in a Spark output directory."""
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_bytes().decode().split("\n")[:-1]
    )
