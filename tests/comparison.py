"""Compare Spark and DuckDB results as multisets of rows."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in in-process DuckDB, registering each table in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            location = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(location)).create_view(table_path.stem)
        return pa.table(connection.sql(query).arrow())


def row_counts(table: pa.Table) -> Counter:
    """Count occurrences of each row, with timestamps in UTC and floats rounded to 12 decimals."""
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    actual_rows = row_counts(actual)
    expected_rows = row_counts(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} surplus rows, such as {sorted(unexpected, key=repr)[:2]!r:.900};"
            f" {missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]!r:.900}"
        )
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if _normalize_type_name(actual_field.type) != _normalize_type_name(
            expected_field.type
        ):
            raise AssertionError(
                f"{actual_field.name} is {actual_field.type}, not {expected_field.type}"
            )


def _normalize_type_name(arrow_type: pa.DataType) -> str:
    """Return a type name without offset width, list field name or time zone (the SQL drops it)."""
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type_name(arrow_type.value_type)}"
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    return str(arrow_type).removeprefix("large_")


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return value if abs(value) > 1e6 else round(value, 12)
    return tuple(value) if isinstance(value, list) else value
