"""Helpers for building inputs and comparing results."""

import os
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from regweave.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 1, 12, tzinfo=UTC)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "float": pa.float32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_schema(table: str) -> pa.Schema:
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    return pa.schema((name, ARROW_TYPES[data_type]) for name, data_type in fields)


def make_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = arrow_schema(table)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the given input tables to ``folder`` as Parquet and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table}.parquet")
    return str(folder)


@cache
def _connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return _connection(data_dir).sql(sql).to_arrow_table()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match in any order; floats may differ in the ninth decimal."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual, expected = (
        _stringify_list_columns(table).sort_by(
            [(name, "ascending") for name in exact_columns + float_columns]
        )
        for table in (actual, expected)
    )
    for name in exact_columns:
        assert actual[name].equals(
            expected[name].cast(actual[name].type)
        ), f"{name} differs"
    for name in float_columns:
        actual_values, expected_values = (
            table[name].cast("double").to_numpy() for table in (actual, expected)
        )
        assert (
            actual[name].null_count == expected[name].null_count
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=2e-9, err_msg=name
        )


def _stringify_list_columns(table: pa.Table) -> pa.Table:
    return pa.table(
        {
            name: (
                list(map(str, column.to_pylist()))
                if pa.types.is_list(column.type)
                else column
            )
            for name, column in zip(table.column_names, table.columns)
        }
    )
