"""Helpers for running Arrow and NumPy code in Spark tasks on size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weathermart.llm.arrays import find_runs
from weathermart.sources.scratch import materialize
from weathermart.sources.shipping import distribute_library

Batches = Iterator[pa.RecordBatch]
Record = dict[str, Any]
Item = TypeVar("Item")

CHUNK_BYTES = 1 << 19
_ROWS_PER_BATCH = 1024
_ROW_BYTES = 1024
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute this library to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition through ``func``, which takes dicts and yields tuples matching ``schema``."""
    binary_indices = [
        index for index, dtype in enumerate(schema.types) if dtype == pa.binary()
    ]

    def estimate_row_size(row: tuple) -> int:
        return _ROW_BYTES + sum(len(row[index] or b"") for index in binary_indices)

    def process_batches(batches: Batches) -> Batches:
        for rows in chunk_by_size(
            func(iter_records(batches)), estimate_row_size, _BATCH_BYTES
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=schema
            )

    return map_batches(df, process_batches, from_arrow_schema(schema).toDDL())


def map_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    func: Callable[[Iterator[Record]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each group's sorted rows through ``func``. Unlike ``applyInArrow``, this scales to many small groups."""

    def process_groups(rows: Iterator[Record]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(*keys)):
            yield from func(group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list[pa.Array]],
    new_fields: pa.Schema,
) -> DataFrame:
    """Add columns computed by ``func`` on small batch slices. Use when a UDF would buffer too many large results."""
    df = df.drop(*new_fields.names)

    def process_slices(batches: Batches) -> Batches:
        for batch in batches:
            rows_per_slice = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), rows_per_slice):
                rows = batch.slice(start, rows_per_slice)
                yield pa.record_batch(
                    [*rows.columns, *func(rows)],
                    [*rows.schema.names, *new_fields.names],
                )

    return map_batches(
        df,
        process_slices,
        f"{df.schema.toDDL()},{from_arrow_schema(new_fields).toDDL()}",
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that can import this library, marked nondeterministic so filters don't re-evaluate it."""
    distribute_library(spark)
    return F.arrow_udf(
        lambda *columns: func(*columns), return_type
    ).asNondeterministic()


def with_memory_release(
    func: Callable[..., Iterator[Item]],
) -> Callable[..., Iterator[Item]]:
    """Wrap a memory-intensive generator function to release unused memory to the OS before and after it runs.

    Workers are reused across tasks, and each allocator would otherwise retain its peak allocation.
    """

    def wrapper(*args: Any) -> Iterator[Item]:
        release_memory()
        yield from func(*args)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Release unused memory held by Arrow's allocator and by the system allocator that NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def iter_records(batches: Batches) -> Iterator[Record]:
    """Yield rows as dicts, converting one batch slice at a time. Numeric lists become NumPy arrays."""

    def column_to_list(column: pa.Array) -> list:
        if pa.types.is_list(column.type) and pa.types.is_primitive(
            column.type.value_type
        ):
            flat_values = column.values.to_numpy()
            offsets = column.offsets.to_pylist()
            return [flat_values[start:end] for start, end in pairwise(offsets)]
        return (
            column.to_pylist()
            if column.null_count
            else column.to_numpy(zero_copy_only=False).tolist()
        )

    for batch in batches:
        names = batch.schema.names
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            for row in zip(
                *map(column_to_list, batch.slice(start, _ROWS_PER_BATCH).columns)
            ):
                yield dict(zip(names, row))


def chunk_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += get_size(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def iter_text_chunks(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row slice, UTF-8 texts)`` chunks of about ``target_bytes``. Texts are never split; nulls are empty."""
    encoded = (
        text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts
    )
    start = 0
    for chunk in chunk_by_size(encoded, lambda text: len(text) + 1, target_bytes):
        yield slice(start, start + len(chunk)), chunk
        start += len(chunk)


def pack_partitions(parts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack narrow records into one row per ``part``, with one binary value per column, to reduce shuffle overhead."""
    order = np.argsort(
        parts.astype(np.min_scalar_type(parts.max(initial=0))), kind="stable"
    )
    starts, _ = find_runs(parts[order])
    packed = {"part": pa.array(parts[order[starts]].astype(np.int64))}
    for name, values in columns.items():
        offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.take(order))]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(packed)


def unpack_column(partition: pa.Table, name: str, dtype: type | np.dtype) -> np.ndarray:
    """Unpack one column of a partition's packed records into a NumPy array."""
    return np.frombuffer(b"".join(partition[name].to_pylist()), dtype)


def get_num_partitions(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return the partition count needed to stay within ``partition_size``, at least the shuffle partition count."""
    return max(
        -(-total_size // partition_size),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
