"""Schemas and keys for the input tables and warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered column types and key.

    ``date_column`` is the non-null column holding each row's date. ``stamp`` is the audit timestamp column, which is
    set to the write time unless the input rows already provide it.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    date_column: str | None = None
    stamp: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def variant(self, name: str | None = None, **extra_columns: str) -> TableSpec:
        """Return a copy of this spec with a new name, extra columns, or both."""
        return replace(
            self, name=name or self.name, columns={**self.columns, **extra_columns}
        )

    def stamped(self, column: str) -> TableSpec:
        """Return a copy of this spec with ``column`` added as its audit timestamp column."""
        return replace(
            self, columns={**self.columns, column: "timestamp_ntz"}, stamp=column
        )


DAY_KEY = ("city", "date")
HOUR_KEY = ("city", "date", "hour")
FACT_KEY = ("city", "date", "category")
MART_KEY = ("weather_label", "category")

# Maps the weather service's hourly variables to column names.
HOURLY_VARIABLES = {
    "temperature_2m": "temperature_c",
    "precipitation": "precipitation_mm",
    "weathercode": "weathercode",
    "windspeed_10m": "windspeed_kmh",
    "cloudcover": "cloudcover_pct",
}

# Maps catalogue column names to CSV export headers.
EXPORT_HEADERS = {
    "app": "App",
    "category": "Category",
    "rating": "Rating",
    "reviews": "Reviews",
    "installs": "Installs",
    "type": "Type",
    "price": "Price",
    "content_rating": "Content Rating",
    "genres": "Genres",
}

# Hourly measures: four continuous readings and a weather code.
READINGS = ("temperature_c", "precipitation_mm", "windspeed_kmh", "cloudcover_pct")
MEASURES = dict.fromkeys(READINGS, "double") | {"weathercode": "int"}

HOUR_COLUMNS = {
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "date": "date",
    "hour": "int",
    **MEASURES,
    "ingested_at": "timestamp_ntz",
}
DAY_COLUMNS = {
    "city": "string",
    "date": "date",
    "avg_temp_c": "double",
    "total_precip_mm": "double",
    "avg_windspeed": "double",
    "avg_cloudcover": "double",
    "dominant_code": "int",
    "weather_label": "string",
    "is_rainy": "int",
    "is_sunny": "int",
}
LISTING_COLUMNS = {
    "app": "string",
    "category": "string",
    "rating": "double",
    "reviews": "bigint",
    "installs": "bigint",
    "type": "string",
    "price": "double",
    "content_rating": "string",
    "genres": "string",
}
APP_COLUMNS = {
    "app": "string",
    "category": "string",
    "rating": "double",
    "reviews": "bigint",
    "installs": "bigint",
    "is_free": "int",
    "price": "double",
}
FACT_COLUMNS = {
    "city": "string",
    "date": "date",
    "category": "string",
    "weather_label": "string",
    "avg_temp_c": "double",
    "total_precip_mm": "double",
    "category_avg_rating": "double",
    "category_total_installs": "bigint",
    "category_app_count": "bigint",
    "install_index": "double",
}
INSIGHT_COLUMNS = {
    "weather_label": "string",
    "category": "string",
    "avg_rating": "double",
    "avg_install_index": "double",
    "record_count": "bigint",
    "pct_vs_baseline": "double",
    "insight_label": "string",
}
CHECK_COLUMNS = {"check_name": "string", "passed": "boolean", "detail": "string"}
AUDIT_COLUMNS = {
    "run_id": "string",
    "stage": "string",
    "status": "string",
    "rows_processed": "bigint",
    "message": "string",
    "started_at": "timestamp_ntz",
    "completed_at": "timestamp_ntz",
}

# Input tables. Where present, ``id`` increases in insertion order.
LOCATIONS = TableSpec(
    "locations",
    {"location_id": "bigint", "name": "string", "lat": "double", "lon": "double"},
)
PAYLOADS = TableSpec(
    "weather_payloads",
    {
        "payload_id": "bigint",
        "location_id": "bigint",
        "city": "string",
        "latitude": "double",
        "longitude": "double",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    key=("payload_id",),
)
EXPORTS = TableSpec(
    "app_exports",
    {"export_id": "bigint", "exported_at": "timestamp_ntz", "header": "string"},
)
EXPORT_RECORDS = TableSpec(
    "app_csv_records",
    {"record_id": "bigint", "export_id": "bigint", "csv_text": "string"},
)
WEATHER_HISTORY = TableSpec(
    "raw_weather", {"id": "bigint", **HOUR_COLUMNS}, ("id",), "date"
)
APP_HISTORY = TableSpec(
    "raw_apps",
    {"id": "bigint", **LISTING_COLUMNS, "ingested_at": "timestamp_ntz"},
    ("id",),
)
FACT_HISTORY = TableSpec(
    "fact_archive",
    {"id": "bigint", **FACT_COLUMNS, "created_at": "timestamp_ntz"},
    ("id",),
    "date",
)
RUN_HISTORY = TableSpec("run_log", {"id": "bigint", **AUDIT_COLUMNS}, ("id",))
INPUT_TABLES = (
    LOCATIONS,
    PAYLOADS,
    EXPORTS,
    EXPORT_RECORDS,
    WEATHER_HISTORY,
    APP_HISTORY,
    FACT_HISTORY,
    RUN_HISTORY,
)

# Warehouse layers. ``payload_id`` and ``pos`` trace an hourly row to its source payload, and
# ``hourly_rows`` is the number of hourly rows aggregated into a staged day.
RAW_WEATHER = TableSpec(
    "raw_weather",
    {**HOUR_COLUMNS, "payload_id": "bigint", "pos": "int"},
    HOUR_KEY,
    "date",
)
RAW_APPS = TableSpec("raw_apps", LISTING_COLUMNS, ("app",)).stamped("ingested_at")
STAGED_WEATHER = (
    TableSpec("stg_weather", DAY_COLUMNS, DAY_KEY, "date")
    .variant(hourly_rows="bigint")
    .stamped("transformed_at")
)
STAGED_APPS = TableSpec("stg_apps", APP_COLUMNS, ("app",)).stamped("transformed_at")
FACTS = TableSpec("fct_weather_app_daily", FACT_COLUMNS, FACT_KEY, "date").stamped(
    "created_at"
)
MART = TableSpec("mart_weather_app_insights", INSIGHT_COLUMNS, MART_KEY).stamped(
    "refreshed_at"
)
AUDIT_LOG = TableSpec("pipeline_log", AUDIT_COLUMNS, ("run_id", "stage"))
LAYER_TABLES = (
    RAW_WEATHER,
    RAW_APPS,
    STAGED_WEATHER,
    STAGED_APPS,
    FACTS,
    MART,
    AUDIT_LOG,
)

# Operational tables that every refresh maintains alongside the layers.
REJECTED_PAYLOADS = PAYLOADS.variant("rejected_payloads", reason="string")
LOADED_DELIVERIES = TableSpec(
    "loaded_deliveries", {"delivery": "string"}, ("delivery",)
).stamped("loaded_at")
CHECK_LOG = TableSpec("check_log", CHECK_COLUMNS).stamped("checked_at")
