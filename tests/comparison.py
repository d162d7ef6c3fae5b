"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from weathermart.schemas import INPUT_TABLES
from weathermart.sources.dataset import input_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for spec in INPUT_TABLES:
            conn.read_parquet(input_path(data_dir, spec)).create_view(spec.name)
        return conn.sql(sql).to_arrow_table()


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas(integer_object_nulls=True)
