"""Export a warehouse to a directory of input tables that the predefined queries can read."""

from __future__ import annotations

from pyspark.sql import functions as F

from weathermart import schemas
from weathermart.sources.dataset import input_path
from weathermart.sources.tables import Warehouse

# (source warehouse table, target input table, timestamp column that determines id order)
_ARCHIVED_TABLES = (
    (schemas.RAW_WEATHER, schemas.WEATHER_HISTORY, "ingested_at"),
    (schemas.RAW_APPS, schemas.APP_HISTORY, "ingested_at"),
    (schemas.FACTS, schemas.FACT_HISTORY, "created_at"),
    (schemas.AUDIT_LOG, schemas.RUN_HISTORY, "completed_at"),
)


def archive_warehouse(warehouse: Warehouse, data_dir: str) -> None:
    """Write the raw tables, the facts and the audit log as new input tables, assigning ids in timestamp order."""
    for source, target, timestamp_column in _ARCHIVED_TABLES:
        # All rows in a load share one timestamp; also sorting by key lets Spark split the load across tasks.
        rows = (
            warehouse.read(source)
            .orderBy(timestamp_column, *source.key)
            .withColumn("id", F.monotonically_increasing_id())
        )
        rows.select(*target.columns).write.parquet(input_path(data_dir, target))
