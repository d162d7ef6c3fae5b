"""Partition sizing and join hints for highly compressed data.

Spark sizes broadcasts and tasks by bytes on disk. Hourly weather and fact data compress so well that they are twenty
to several hundred times larger in memory.
"""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
TASK_BYTES = 16 << 20

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITIONS_PER_CORE = 8
# A task that writes only a few date partitions keeps a writer open for each, avoiding a sort by date.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "6"}
# Without this, a cached DataFrame keeps the session's fixed shuffle partition count regardless of its size.
_CACHE_PARTITIONING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_conf: dict[SparkSession, dict[str, str | None]] = {}


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to keep an input that grows with the data off the driver, however small it is on disk."""
    return df.hint("merge")


def repartition_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition stored data by a high-cardinality key, targeting ``ROWS_PER_TASK`` rows per partition.

    Use before an aggregation that barely reduces its input and would otherwise hold entire splits in memory.
    """
    return df.repartition(df.count() // ROWS_PER_TASK + 1, *key_cols)


@contextmanager
def limit_task_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily target at most ``TASK_BYTES`` of file or shuffle input per task.

    Contexts may overlap across threads. The session's original configuration is restored when the last one exits.
    """
    with _lock:
        if not _active_contexts[spark]:
            overrides = (
                _build_task_size_conf(spark)
                | _CONCURRENT_WRITERS_CONF
                | _CACHE_PARTITIONING_CONF
            )
            _original_conf[spark] = {
                key: spark.conf.get(key, None) for key in overrides
            }
            _apply_conf(spark, overrides)
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _apply_conf(spark, _original_conf.pop(spark))


def _build_task_size_conf(spark: SparkSession) -> dict[str, str | None]:
    """Build the config overrides that cap partition size and set the initial shuffle partition count.

    AQE coalesces shuffle partitions up to the target size but does not split them, so it must start with enough.
    """
    size_conf = {
        key: str(min(_parse_bytes(spark.conf.get(key)), TASK_BYTES))
        for key in _PARTITION_SIZE_KEYS
    }
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return size_conf | {
        _INITIAL_PARTITIONS_KEY: str(
            max(
                num_partitions,
                _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        )
    }


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def _apply_conf(spark: SparkSession, conf: dict[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
