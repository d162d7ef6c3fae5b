"""Landing zone for weather service responses, stored as JSON Lines with their site and fetch time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from weathermart.functions.clock import utc_now
from weathermart.schemas import PAYLOADS
from weathermart.sources import files

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def write_payloads(
    payloads: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write payloads to a new directory, optionally partitioned by an additional column."""
    partition_cols = [partition_by] if partition_by else []
    payloads.select(*PAYLOADS.columns, *partition_cols).write.partitionBy(
        *partition_cols
    ).options(**_JSON_OPTIONS).json(path)


def land_payloads(payloads: DataFrame, landing_dir: str) -> str:
    """Atomically publish payloads as a new delivery in the landing directory and return its path."""
    spark = payloads.sparkSession
    delivery_dir = f"{landing_dir}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    with files.staging_folder(spark, landing_dir) as staging_dir:
        write_payloads(payloads, f"{staging_dir}/payloads")
        if not files.publish_folder(spark, f"{staging_dir}/payloads", delivery_dir):
            raise OSError(f"Could not publish {delivery_dir}")
    return delivery_dir


def list_deliveries(spark: SparkSession, landing_dir: str) -> list[str]:
    """Return the paths of the published deliveries in a landing directory."""
    return [
        f"{landing_dir}/{name}"
        for name in files.list_names(spark, landing_dir, "")
        if not name.startswith(("_", "."))
    ]


def read_payloads(spark: SparkSession, *paths: str) -> DataFrame:
    """Read payloads from specific deliveries or from an entire landing directory."""
    return (
        spark.read.schema(PAYLOADS.schema)
        .options(recursiveFileLookup=True, **_JSON_OPTIONS)
        .json(list(paths))
    )


def stream_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the payloads in a landing directory as a streaming DataFrame."""
    return (
        spark.readStream.schema(PAYLOADS.schema)
        .options(recursiveFileLookup=True, **_JSON_OPTIONS)
        .json(landing_dir)
    )
