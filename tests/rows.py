"""Helpers for building small tables of synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weathermart.schemas import (
    APP_HISTORY,
    FACT_HISTORY,
    WEATHER_HISTORY,
    HOURLY_VARIABLES,
    PAYLOADS,
    TableSpec,
)

Row = Mapping[str, Any]

DAY = date(2024, 3, 1)
MORNING = datetime(2024, 3, 1, 6)

# Default values for input columns that a test omits. Columns not listed here default to null.
COLUMN_DEFAULTS = {
    **dict.fromkeys(("city", "name"), "Aston"),
    **dict.fromkeys(("latitude", "longitude", "lat", "lon"), 1.0),
    **dict.fromkeys(
        ("ingested_at", "fetched_at", "created_at", "exported_at", "completed_at"),
        MORNING,
    ),
    **dict.fromkeys(("location_id", "export_id"), 1),
    "date": DAY,
    "hour": 0,
    "http_status": 200,
    "category": "GAME",
    "run_id": "r",
    "stage": "load",
    "status": "success",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def table(columns: str, *rows: tuple, **defaults: Any) -> list[Row]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(spec: TableSpec, rows: Iterable[Row], **defaults: Any) -> pa.Table:
    """Build an Arrow table, filling omitted columns from ``defaults`` or with null. ``id`` auto-increments from 1."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    return pa.Table.from_pylist(
        [{"id": row_id, **defaults, **row} for row_id, row in enumerate(rows, 1)],
        schema,
    )


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Row], **defaults: Any
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows, **defaults), spec.schema)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    return make_df(
        spark,
        TableSpec("rows", columns),
        (dict(zip(columns, row, strict=True)) for row in rows),
    )


def hours(spark: SparkSession, rows: Iterable[Row], **defaults: Any) -> DataFrame:
    base_row = {
        "city": "Aston",
        "latitude": 1.0,
        "longitude": 2.0,
        "date": DAY,
        "hour": 0,
        "ingested_at": MORNING,
    }
    return make_df(spark, WEATHER_HISTORY, rows, **base_row | defaults)


def make_listings_df(
    spark: SparkSession, rows: Iterable[Row], **defaults: Any
) -> DataFrame:
    base_row = {
        "category": "GAME",
        "rating": 4.5,
        "reviews": 10,
        "installs": 100,
        "type": "Free",
        "price": 0.0,
    }
    return make_df(spark, APP_HISTORY, rows, ingested_at=MORNING, **base_row | defaults)


def make_facts_df(
    spark: SparkSession, rows: Iterable[Row], **defaults: Any
) -> DataFrame:
    """Build a fact DataFrame, assigning each row a unique city unless one is specified."""
    base_row = {
        "date": DAY,
        "category": "GAME",
        "weather_label": "Sunny",
        "install_index": 1.5,
        "created_at": MORNING,
    }
    rows_with_city = (
        {"city": f"City {i}", **defaults, **row} for i, row in enumerate(rows)
    )
    return make_df(spark, FACT_HISTORY, rows_with_city, **base_row)


def make_payloads_df(
    spark: SparkSession, rows: Iterable[Row], **defaults: Any
) -> DataFrame:
    base_row = {
        "location_id": 1,
        "city": "Aston",
        "latitude": 1.0,
        "longitude": 2.0,
        "fetched_at": MORNING,
    }
    rows_with_id = (
        {"payload_id": payload_id, **row} for payload_id, row in enumerate(rows, 1)
    )
    return make_df(
        spark, PAYLOADS, rows_with_id, http_status=200, **base_row | defaults
    )


def hourly_timestamps(
    first_day: int, days: int = 1, hours_per_day: int = 2
) -> list[str]:
    return [
        f"{day(first_day + offset)}T{hour:02d}:00"
        for offset in range(days)
        for hour in range(hours_per_day)
    ]


def body(times: list, temperature: float = 10.0, **overrides: Any) -> str:
    """Build a weather API response body with constant rain. Pass ``...`` for an array to omit it."""
    defaults = dict(zip(HOURLY_VARIABLES, (temperature, 2, 61, 5, 90), strict=True))
    hourly = {
        "time": times,
        **{name: [value] * len(times) for name, value in defaults.items()},
        **overrides,
    }
    return json.dumps(
        {"hourly": {name: array for name, array in hourly.items() if array is not ...}}
    )


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows in sorted order, nulls first, as tuples or as scalars if there is only one column."""
    selected_df = rows.select(*columns or rows.columns)
    ordered = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return ordered if len(selected_df.columns) > 1 else [value for (value,) in ordered]
