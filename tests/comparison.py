"""Compare Spark results with DuckDB or with each other, and inspect plans and partitioning."""

import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query, exposing each Parquet table in ``data_dir`` as a same-named view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        # Without can_have_nan, DuckDB infers from min/max statistics that a column has no NaNs.
        relation = connection.sql(
            f"FROM read_parquet('{file_pattern}', can_have_nan = true)"
        )
        relation.create_view(table_path.stem)
    return connection.sql(query)


def assert_same_rows(
    actual: Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that rows match, including duplicates. Only doubles are compared with a tolerance."""
    actual, expected = (
        [_normalize_row(row) for row in _collect_rows(rows)]
        for rows in (actual, expected)
    )
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(_with_tolerance(value) for value in expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(
    actual_df: DataFrame, query: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    expected = run_sql(query, data_dir)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in actual_df.dtypes
    ]
    assert actual_schema == list(
        zip(expected.columns, map(str, expected.types), strict=True)
    )
    assert_same_rows(actual_df, expected.fetchall(), ordered)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    rows_with_partition_id = df.select(spark_partition_id(), "*").collect()
    return list(Counter(row[0] for row in rows_with_partition_id).values())


def _collect_rows(rows: Iterable) -> Iterable:
    return rows.collect() if isinstance(rows, DataFrame) else rows


def _normalize_row(row: Iterable) -> tuple:
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _with_tolerance(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
