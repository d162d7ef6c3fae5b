"""Run a warehouse job on each micro-batch of a stream.

Spark replays a batch if the job stopped before completing it, so every job here is idempotent.
Data can arrive arbitrarily late, which rules out watermarks, so a state store could never evict anything.
Most jobs instead keep their state in date-partitioned tables, where a batch touches only its own partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from weathermart.sources.tables import Table, Warehouse


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    job: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer whose checkpoint is stored in the warehouse it writes to.

    The ``availableNow`` trigger processes all available data and then stops. Override it to run continuously.
    """
    checkpoint_dir = f"{warehouse.root}/_checkpoints/{checkpoint_name}"
    return (
        stream.writeStream.foreachBatch(job)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )


def append_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless its ``batch_id`` has already been committed."""
    if table.bookmarks.get("batch_id", -1) < batch_id:
        table.append(table.by_date(df), {"batch_id": batch_id})
