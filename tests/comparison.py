"""Helpers for comparing a job's output rows and files with the expected results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dosemart.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _row_counts(table: pa.Table) -> Counter:
    return Counter(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def assert_same_rows(actual_df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.columns
    assert duckdb.connect().from_arrow(actual).types == expected.types
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected.to_arrow_table())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra + missing
    ), f"{len(extra)} surplus rows {extra[:3]}, {len(missing)} missing {missing[:3]}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Map each Parquet file under a local directory to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def damage(directory: str) -> None:
    """Corrupt the Parquet files under a directory so that any attempt to read them fails."""
    assert get_parquet_mtimes(directory)
    for path in get_parquet_mtimes(directory):
        Path(path).write_bytes(b"unreadable")
