"""Streaming detection of stalled runs from the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from weathermart.operators.audit import (
    is_terminal_event,
    get_run_progress,
    find_stalled_runs,
)
from weathermart.operators.joins import global_aggregate
from weathermart.operators.picking import last_per_key
from weathermart.schemas import TableSpec
from weathermart.sources.tables import Warehouse
from weathermart.streaming.batches import append_idempotent, for_each_batch

STALLED_RUNS = TableSpec(
    "stalled_runs",
    {
        "run_id": "string",
        "last_stage": "string",
        "last_seen_at": "timestamp_ntz",
        "stages_seen": "bigint",
    },
    key=("run_id",),
)
ENDED_RUNS = TableSpec("ended_runs", {"run_id": "string"})
OPEN_STAGES = TableSpec(
    "open_stages",
    {
        "id": "bigint",
        "run_id": "string",
        "stage": "string",
        "status": "string",
        "completed_at": "timestamp_ntz",
    },
)
LOG_WATERMARK = TableSpec("log_clock", {"completed_at": "timestamp_ntz"})


def build_stalled_runs_writer(
    audit_log: DataFrame, warehouse: Warehouse, timeout_hours: int = 1
) -> DataStreamWriter:
    """Build a stream writer that maintains the table of open runs inactive beyond the timeout.

    Inactivity is measured against the latest event time in the audit log. The state table holds the latest row
    per stage of each open run. Ended runs are evicted from it, and only their IDs are appended to a separate
    table so that late-arriving rows cannot reopen them. The streaming query itself is stateless.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stalled, open_stages, ended, watermark = map(
            warehouse.table, (STALLED_RUNS, OPEN_STAGES, ENDED_RUNS, LOG_WATERMARK)
        )
        append_idempotent(
            ended,
            batch.filter(is_terminal_event()).select("run_id").distinct(),
            batch_id,
        )
        watermark.replace(
            watermark.read()
            .union(batch.select("completed_at"))
            .agg(F.max("completed_at").alias("completed_at"))
        )
        stage_events = open_stages.read().unionByName(
            batch.select(*OPEN_STAGES.columns)
        )
        latest = last_per_key(stage_events, ["run_id", "stage"], ["completed_at", "id"])
        open_stages.replace(latest.join(ended.read(), "run_id", "left_anti"))
        max_event_time = global_aggregate(watermark.read(), F.max("completed_at"))
        stalled.replace(
            find_stalled_runs(
                get_run_progress(open_stages.read()), max_event_time, timeout_hours
            )
        )

    return for_each_batch(audit_log, warehouse, "stalled_runs", process_batch)
