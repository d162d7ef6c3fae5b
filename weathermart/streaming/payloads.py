"""Streaming ingestion of weather payloads from the landing zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from weathermart.plans.refresh import refresh
from weathermart.plans.stages import ingest_payloads
from weathermart.schemas import RAW_WEATHER, REJECTED_PAYLOADS
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.tables import Warehouse, retry_on_conflict
from weathermart.streaming.batches import for_each_batch


def build_hourly_weather_writer(
    payloads: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that loads the hourly table. The first value stored for an hour is kept, regardless of age."""

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        retry_on_conflict(
            lambda: ingest_payloads(
                batch_df,
                warehouse.table(RAW_WEATHER),
                warehouse.table(REJECTED_PAYLOADS),
            )
        )

    return for_each_batch(payloads, warehouse, "hours", ingest_batch)


def build_warehouse_writer(
    payloads: DataFrame,
    warehouse: Warehouse,
    export_paths: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Build a writer that runs the entire refresh pipeline per micro-batch, with a run ID derived from the batch ID.

    A failed quality gate does not stop the stream. An error does, so that the batch is replayed on restart.
    """

    def run_refresh(batch_df: DataFrame, batch_id: int) -> None:
        refresh(
            warehouse, batch_df, export_paths, settings, run_id=f"s{batch_id:07x}"
        ).raise_error()

    return for_each_batch(payloads, warehouse, "refresh", run_refresh)
