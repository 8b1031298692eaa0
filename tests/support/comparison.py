"""Helpers for comparing results with each other and with DuckDB queries, ignoring row order."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame

from tests.support.awkward import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pyarrow.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column's values, sorted with nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def list_data_files(directory: str) -> set[Path]:
    """List data files recursively. Spark never reuses a file name, so equal sets mean that nothing was rewritten."""
    return set(Path(directory).rglob("part-*"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pyarrow.parquet.read_metadata(file).num_rows for file in files)


def assert_same_rows(
    actual: DataFrame | pyarrow.Table, expected: DataFrame | pyarrow.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and tolerating floating-point summation error."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: pyarrow.types.is_floating(actual[name].type),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns), _sorted_rows(expected, sort_columns)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} instead of {expected_row}"


def _sorted_rows(table: pyarrow.Table, columns: list[str]) -> list[tuple]:
    values = (
        [None if value != value else value for value in table[name].to_pylist()]
        for name in columns
    )
    return sorted(zip(*values), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 5) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
