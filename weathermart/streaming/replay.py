"""Replay a stored table through a streaming job to rebuild the job's output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from weathermart.operators.joins import global_aggregate
from weathermart.sources import files
from weathermart.sources.landing import stream_payloads, write_payloads
from weathermart.sources.scratch import scratch_path
from weathermart.sources.sizing import limit_task_size

StreamingJob = Callable[[DataFrame], DataStreamWriter]

_DELIVERY_COLUMN = "delivery"


def assign_range_buckets(df: DataFrame, order_col: str, parts: int = 3) -> Column:
    """Assign each row to one of ``parts`` approximate quantile buckets of ``order_col``. Ties share a bucket."""
    boundaries = global_aggregate(
        df, F.percentile_approx(order_col, [i / parts for i in range(1, parts)], 100)
    )
    return sum((F.col(order_col) > boundaries[i]).cast("int") for i in range(parts - 1))


def replay(df: DataFrame, batch_key: Column, job: StreamingJob) -> None:
    """Replay rows through ``job`` as a Parquet file stream, with one micro-batch per ``batch_key`` value, in order."""
    spark = df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    with limit_task_size(spark):
        df.withColumn(_DELIVERY_COLUMN, batch_key).write.partitionBy(
            _DELIVERY_COLUMN
        ).parquet(f"{replay_dir}/waiting")
    files.make_folder(spark, f"{replay_dir}/arrived")
    _replay_deliveries(
        replay_dir,
        spark.readStream.schema(df.schema).parquet(
            f"{replay_dir}/arrived", recursiveFileLookup=True
        ),
        job,
    )


def replay_payloads(payloads: DataFrame, batch_key: Column, job: StreamingJob) -> None:
    """Replay payloads like ``replay``, but in the JSON landing format that the fetch job writes."""
    spark = payloads.sparkSession
    replay_dir = scratch_path(spark, "replay")
    write_payloads(
        payloads.withColumn(_DELIVERY_COLUMN, batch_key),
        f"{replay_dir}/waiting",
        _DELIVERY_COLUMN,
    )
    files.make_folder(spark, f"{replay_dir}/arrived")
    _replay_deliveries(replay_dir, stream_payloads(spark, f"{replay_dir}/arrived"), job)


def _replay_deliveries(replay_dir: str, stream: DataFrame, job: StreamingJob) -> None:
    """Publish each delivery atomically and process it as one micro-batch, resuming the job from its checkpoint."""
    spark, writer = stream.sparkSession, job(stream)
    # Names are already in lexicographic order, so a stable sort by length gives numeric order.
    for name in sorted(
        files.list_names(spark, f"{replay_dir}/waiting", _DELIVERY_COLUMN), key=len
    ):
        if not files.publish_folder(
            spark, f"{replay_dir}/waiting/{name}", f"{replay_dir}/arrived/{name}"
        ):
            raise OSError(f"Could not deliver {name} in {replay_dir}")
        writer.start().awaitTermination()
