"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.schemas import RAW_TABLES

EXTRACT_TABLES = [*RAW_TABLES, *(spec.name for spec in RAW_TABLES.values())]


def connect(extract_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the extract's tables registered as views."""
    connection = duckdb.connect()
    for name in EXTRACT_TABLES:
        connection.read_parquet(f"{extract_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_result(
    result_df: DataFrame, extract_dir: Path | str, query: str
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _temporal_to_numeric(result_df.toArrow())
    expected = _temporal_to_numeric(connect(extract_dir).sql(query).to_arrow_table())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _temporal_to_numeric(table: pa.Table) -> pa.Table:
    """Cast timestamps and dates to epoch offsets to avoid Python's limited year range."""

    def normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).cast(pa.duration("us"))
        if pa.types.is_date(column.type):
            return column.cast(pa.int32()).cast(pa.int64()).cast(pa.duration("s"))
        if pa.types.is_list(column.type):
            return column.cast(pa.list_(column.type.value_type))
        return column

    return pa.table(
        [normalize_column(column) for column in table.columns], names=table.column_names
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[str]]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            f"{v + 0.0:.9g}" if isinstance(v, float) else "" for v in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-10)
    return got == wanted
