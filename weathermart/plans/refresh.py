"""Refresh pipeline: load new payloads and the catalogue through raw, staging and fact tables to the quality-gated mart.

Each stage determines its pending work solely from the stored tables. Each table bookmarks the last source version it
processed, so runs are incremental and resume any work left by an interrupted run.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.clock import timestamp_literal, utc_now
from weathermart.operators.audit import FAILED, OPTIONAL_STAGE, SUCCESS
from weathermart.plans import stages
from weathermart.plans.fetch import FetchResult, fetch_recent_weather
from weathermart.plans.summary import publish_gated
from weathermart.schemas import (
    AUDIT_LOG,
    FACTS,
    LOADED_DELIVERIES,
    RAW_APPS,
    RAW_WEATHER,
    REJECTED_PAYLOADS,
    STAGED_APPS,
    STAGED_WEATHER,
)
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.landing import list_deliveries, read_payloads
from weathermart.sources.service import WeatherService
from weathermart.sources.tables import Warehouse, retry_on_conflict

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The outcome of a pipeline run. A run halted by the quality gate is unsuccessful but has no ``error``.

    ``rows`` maps each completed stage to the number of rows it wrote. ``fetch`` holds the fetch result, if any.
    """

    run_id: str
    succeeded: bool
    rows: Mapping[str, int]
    error: Exception | None = None
    fetch: FetchResult | None = None

    def raise_error(self) -> None:
        """Raise the error that ended the run, if any."""
        if self.error:
            raise self.error


class _QualityGateError(Exception):
    """The facts failed a quality check. The details are in the check log."""


def refresh(
    warehouse: Warehouse,
    payloads: DataFrame,
    export_paths: Sequence[str],
    settings: Settings = DEFAULTS,
    *,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> RunResult:
    """Run the five stages in order and write an audit row for each.

    A failure in any stage except catalogue ingestion ends the run. Reusing a ``run_id`` retries that run and still
    leaves one audit row per stage. ``stop_after`` simulates a crash immediately after the named stage's write, for
    testing recovery.
    """
    return _run_pipeline(
        warehouse,
        lambda: _ingest_weather(warehouse, payloads),
        export_paths,
        settings,
        run_id,
        stop_after,
    )


def refresh_from_landing(
    warehouse: Warehouse,
    landing_dir: str,
    export_paths: Sequence[str],
    settings: Settings = DEFAULTS,
) -> RunResult:
    """Refresh from the pending deliveries in a landing directory. Already loaded deliveries are not read."""

    def ingest() -> int:
        loaded_names = {
            name
            for (name,) in warehouse.read(LOADED_DELIVERIES)
            .select("delivery")
            .collect()
        }
        pending_paths = [
            path
            for path in list_deliveries(warehouse.spark, landing_dir)
            if posixpath.basename(path) not in loaded_names
        ]
        return _ingest_deliveries(warehouse, pending_paths) if pending_paths else 0

    return _run_pipeline(warehouse, ingest, export_paths, settings)


def daily_run(
    warehouse: Warehouse,
    locations: DataFrame,
    service: WeatherService,
    landing_dir: str,
    export_paths: Sequence[str],
    settings: Settings = DEFAULTS,
    *,
    run_date: date | None = None,
) -> RunResult:
    """Fetch each site's recent weather, land the responses and refresh from them in a single audited run."""
    fetch_result = None

    def ingest() -> int:
        nonlocal fetch_result
        # The stage is retried on a write conflict; reuse the result so each site is requested only once.
        fetch_result = fetch_result or fetch_recent_weather(
            locations, service, landing_dir, run_date, settings
        )
        return _ingest_deliveries(warehouse, [fetch_result.delivery])

    return replace(
        _run_pipeline(warehouse, ingest, export_paths, settings), fetch=fetch_result
    )


def _run_pipeline(
    warehouse: Warehouse,
    ingest_weather: Callable[[], int],
    export_paths: Sequence[str],
    settings: Settings,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> RunResult:
    stage_jobs: dict[str, Callable[[], int]] = {
        "ingest_weather": ingest_weather,
        "ingest_apps": lambda: stages.seed_catalogue(
            export_paths, warehouse.table(RAW_APPS), settings
        ),
        "transform_weather": lambda: _transform_weather(warehouse, settings),
        "transform_apps": lambda: _transform_apps(warehouse, settings),
        "load": lambda: _load(warehouse, settings),
    }
    warehouse.create_tables()
    audit_trail = _AuditTrail(warehouse, run_id)
    row_counts = {}
    for stage, job in stage_jobs.items():
        started_at = utc_now()
        try:
            row_counts[stage] = retry_on_conflict(job)
        except _QualityGateError:
            audit_trail.record(stage, FAILED, started_at)
            return RunResult(audit_trail.run_id, succeeded=False, rows=row_counts)
        except Exception as error:
            log.exception("Stage %s of run %s failed", stage, audit_trail.run_id)
            audit_trail.record(stage, FAILED, started_at, message=str(error))
            if stage != OPTIONAL_STAGE:
                return RunResult(
                    audit_trail.run_id, succeeded=False, rows=row_counts, error=error
                )
        else:
            if stage == stop_after:
                return RunResult(audit_trail.run_id, succeeded=False, rows=row_counts)
            audit_trail.record(stage, SUCCESS, started_at, row_counts[stage])
    return RunResult(audit_trail.run_id, succeeded=True, rows=row_counts)


def _ingest_weather(warehouse: Warehouse, payloads: DataFrame) -> int:
    return stages.ingest_payloads(
        payloads, warehouse.table(RAW_WEATHER), warehouse.table(REJECTED_PAYLOADS)
    )


def _ingest_deliveries(warehouse: Warehouse, delivery_paths: Sequence[str]) -> int:
    """Ingest the deliveries, then mark them as loaded. A crash between the two writes only causes a re-read."""
    inserted_count = _ingest_weather(
        warehouse, read_payloads(warehouse.spark, *delivery_paths)
    )
    delivery_names = F.explode(
        F.lit([posixpath.basename(path) for path in delivery_paths])
    ).alias("delivery")
    loaded_deliveries = warehouse.spark.range(1, numPartitions=1).select(delivery_names)
    retry_on_conflict(
        lambda: warehouse.table(LOADED_DELIVERIES).append(loaded_deliveries)
    )
    return inserted_count


def _transform_weather(warehouse: Warehouse, settings: Settings) -> int:
    staged_weather = warehouse.table(STAGED_WEATHER)
    # Any day with a previously processed hour is already staged, so all hours of a pending day are in this batch.
    new_hours = warehouse.table(RAW_WEATHER).news_for(staged_weather)
    return stages.stage_days(new_hours, staged_weather, settings) if new_hours else 0


def _transform_apps(warehouse: Warehouse, settings: Settings) -> int:
    staged_apps = warehouse.table(STAGED_APPS)
    if not staged_apps.is_empty:
        return 0
    # Seeded listings have no insertion order, so a content hash is the tiebreaker for any duplicate apps.
    return stages.stage_catalogue(
        warehouse.read(RAW_APPS).withColumn("id", F.xxhash64("*")),
        staged_apps,
        settings,
    )


def _load(warehouse: Warehouse, settings: Settings) -> int:
    facts = warehouse.table(FACTS)
    if new_days := warehouse.table(STAGED_WEATHER).news_for(facts):
        stages.extend_facts(new_days, warehouse.read(STAGED_APPS), facts)
    if not publish_gated(warehouse, settings):
        raise _QualityGateError
    # This stage only derives rows from data that earlier stages have already counted.
    return 0


class _AuditTrail:
    """Audit log writer for a single run."""

    def __init__(self, warehouse: Warehouse, run_id: str | None) -> None:
        self._warehouse = warehouse
        self.run_id = run_id or uuid.uuid4().hex[:8]
        self._earlier: dict[str, str] = {}
        if run_id:
            existing_rows = warehouse.read(AUDIT_LOG).filter(F.col("run_id") == run_id)
            self._earlier = dict(existing_rows.select("stage", "status").collect())

    def record(
        self,
        stage: str,
        status: str,
        started_at: datetime,
        row_count: int = 0,
        message: str = "",
    ) -> None:
        """Write a stage's audit row. On a rerun, keep a previous success and overwrite a previous failure."""
        log.info("Run %s, stage %s: %s, %d rows", self.run_id, stage, status, row_count)
        if self._earlier.get(stage) == SUCCESS:
            return
        values = [
            *map(F.lit, (self.run_id, stage, status, row_count, message)),
            timestamp_literal(started_at),
            timestamp_literal(),
        ]
        row = (
            self._warehouse.spark.range(1, numPartitions=1)
            .select(values)
            .toDF(*AUDIT_LOG.columns)
        )

        def write() -> int:
            audit_log = self._warehouse.table(AUDIT_LOG)
            return (
                audit_log.upsert(row)
                if stage in self._earlier
                else audit_log.append(row)
            )

        retry_on_conflict(write)
