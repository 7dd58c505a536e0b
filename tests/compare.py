"""Helpers for comparing Spark results against DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    conn = duckdb.connect()
    for file in Path(tables_dir).glob("*.parquet"):
        conn.read_parquet(str(file)).create_view(file.stem)
    return conn


def query(tables_dir: str, sql: str) -> list[tuple]:
    return connect(tables_dir).sql(sql).fetchall()


def to_row_counts(table: pa.Table) -> Counter:
    """Count occurrences of each row, with floats rounded, for order-independent comparison."""
    columns = [
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(zip(*columns))


def assert_same_rows(result_df: DataFrame, expected: list[tuple] | Counter) -> None:
    actual_counts = to_row_counts(result_df.toArrow())
    expected_counts = Counter(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {list(extra)[:3]}; "
        f"{missing.total()} of {expected_counts.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    expected = connect(tables_dir).sql(sql).to_arrow_table()
    actual_schema = result_df.limit(0).toArrow().schema
    assert list(zip(actual_schema.names, actual_schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(result_df, to_row_counts(expected))
