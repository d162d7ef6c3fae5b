"""Live and recorded weather service clients.

A service is a function that takes a DataFrame of requests and appends five columns: ``payload_id``,
``fetched_at``, ``http_status``, ``body`` and ``error``. A request that gets no response keeps its row, with a null
status and any error message.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.operators.picking import last_per_key
from weathermart.sources.sizing import never_broadcast

WeatherService = Callable[[DataFrame], DataFrame]

# The public Open-Meteo forecast endpoint, whose request and response formats this package uses.
PUBLIC_ENDPOINT = "https://api.open-meteo.com/v1/forecast"


def http_service(
    endpoint: str = PUBLIC_ENDPOINT,
    *,
    tasks: int | None = None,
    connections_per_task: int = 4,
    open_url: Callable[..., Any] = urllib.request.urlopen,
) -> WeatherService:
    """Create a service that sends HTTP requests from the executors.

    Concurrency is capped at ``tasks`` times ``connections_per_task`` requests; the default is one task per core.
    ``open_url`` is called like ``urllib.request.urlopen``; override it to add a proxy, an API key or retries.
    Every evaluation of the resulting DataFrame resends the requests, so materialize it before reusing it.
    """

    # Nested functions are pickled by value, so the executors do not need this package installed.
    def fetch(
        query: str, timeout: float
    ) -> tuple[datetime, int | None, str | None, str | None]:
        status = body = error = None
        try:
            with open_url(f"{endpoint}?{query}", timeout=timeout) as response:
                status, body = response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as http_error:
            status, error = http_error.code, str(http_error)
        except Exception as exc:
            error = repr(exc)
        return datetime.now(UTC).replace(tzinfo=None), status, body, error

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        response_type = pa.struct(
            {
                "fetched_at": pa.timestamp("us"),
                "http_status": pa.int32(),
                "body": pa.string(),
                "error": pa.string(),
            }
        )
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                responses = pool.map(
                    fetch,
                    batch["query"].to_pylist(),
                    batch["timeout_seconds"].to_pylist(),
                )
                yield batch.append_column("answer", pa.array(responses, response_type))

    def send_requests(requests: DataFrame) -> DataFrame:
        response_col = F.lit(None).cast(
            "struct<fetched_at: timestamp_ntz, http_status: int, body: string, error: string>"
        )
        # Requests are small but slow, so partition by available cores rather than by data size.
        partitioned_df = requests.repartition(
            tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        responses_df = partitioned_df.mapInArrow(
            fetch_batches, requests.withColumn("answer", response_col).schema
        )
        payload_id = F.xxhash64("location_id", "query", "answer.fetched_at").alias(
            "payload_id"
        )
        return responses_df.select(*requests.columns, payload_id, "answer.*")

    return send_requests


def recorded_service(payloads: DataFrame) -> WeatherService:
    """Create a service that returns the latest recorded payload for each request's site and run date."""
    recorded_df = payloads.select(
        "location_id",
        F.col("fetched_at").cast("date").alias("run_date"),
        "payload_id",
        "fetched_at",
        "http_status",
        "body",
    )
    responses_df = last_per_key(
        recorded_df, ["location_id", "run_date"], ["fetched_at", "payload_id"]
    )
    responses_df = responses_df.withColumn("error", F.lit(None).cast("string"))
    return lambda requests: requests.join(
        never_broadcast(responses_df), ["location_id", "run_date"], "left"
    )
