"""Join strategies for cases where one side is usually small but has no guaranteed size limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from weathermart.sources.scratch import materialize
from weathermart.sources.sizing import never_broadcast, limit_task_size

BROADCAST_BYTES = 32 * 1024 * 1024

_NUM_SALTS = 1024
_SIEVE_WORDS = 1 << 16
_MAX_ROWS_PER_TASK = 2_000_000
_MIN_ROWS_PER_TASK = 20_000


def global_aggregate(rows: DataFrame, *aggregates: Column) -> Column:
    """Aggregate all of ``rows`` in a scalar subquery that yields one value, or a struct for multiple aggregates."""
    return rows.agg(
        aggregates[0] if len(aggregates) == 1 else F.struct(*aggregates)
    ).scalar()


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a DataFrame with a flat schema and report whether it is small enough to broadcast.

    The size is measured during the write, because compressed file sizes would underestimate it.
    """
    materialized, _, size_bytes = _materialize_with_stats(df)
    return materialized, size_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if its measured size is within the threshold.

    Broadcasting avoids shuffling the other side, regardless of skew. Above the threshold this falls back to a
    shuffle join, where adaptive query execution splits skewed partitions.
    """
    materialized, is_small = materialize_and_check_size(df)
    return F.broadcast(materialized) if is_small else never_broadcast(materialized)


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys``, plus false positives at a rate that grows with the number of keys.

    The keys are hashed into a fixed-size bitmap. Only the bitmap is broadcast, and ``rows`` is not shuffled.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(_SIEVE_WORDS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("marks")
    bitmap = F.broadcast(keys.groupBy(word_index.alias("word")).agg(bitmask))
    return (
        rows.withColumn("word", word_index)
        .join(bitmap, "word")
        .filter(F.bit_get("marks", bit_index) == 1)
        .select(rows.columns)
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a potentially skewed key to a lookup table of any size. ``rows`` may be read twice.

    If the lookup table is too large to broadcast, its rows are replicated once per salt that their key has in
    ``rows``. This spreads a hot key across many tasks, while a rare key needs only a single copy.
    """
    materialized, is_small = materialize_and_check_size(lookup)
    if is_small:
        return rows.join(F.broadcast(materialized), list(on), how)
    # Spark cannot hash maps, so cast columns that contain one to string first.
    hash_cols = (
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in rows.dtypes
    )
    salted = rows.withColumn("salt", F.pmod(F.hash(*hash_cols), F.lit(_NUM_SALTS)))
    replicated = salted.select(*on, "salt").distinct().join(materialized, list(on))
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def fan_out_join(
    rows: DataFrame,
    items: DataFrame,
    partition_cols: Sequence[str],
    on: Sequence[str] = (),
) -> DataFrame:
    """Cross join ``rows`` and ``items``, or equi-join them if ``on`` is given, range-partitioned by ``partition_cols``.

    Intended for tables whose grain is the product of both inputs, such as one fact per day and category. ``rows`` is
    repartitioned before the fan-out, while still small, with a partition count based on the estimated output size.
    As long as ``items`` can be broadcast, the result itself is never shuffled.
    """
    with limit_task_size(rows.sparkSession):
        (rows, row_count, _), (items, item_count, item_bytes) = _materialize_with_stats(
            rows
        ), _materialize_with_stats(items)
    estimated_rows = row_count * item_count
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        estimated_rows // _MAX_ROWS_PER_TASK + 1,
        min(parallelism, estimated_rows // _MIN_ROWS_PER_TASK),
    )
    left = rows.repartitionByRange(num_partitions, *partition_cols)
    right = F.broadcast(items) if item_bytes <= BROADCAST_BYTES else items
    return left.join(right, list(on)) if on else left.crossJoin(right)


def _materialize_with_stats(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize a DataFrame with a flat schema as a scratch table and return it with its row count and byte size."""
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *length_exprs])
    observation = Observation()
    metrics = F.expr("count(*) AS rows"), F.expr(
        f"coalesce(sum({row_bytes}), 0) AS bytes"
    )
    return (
        materialize(df.observe(observation, *metrics)),
        observation.get["rows"],
        observation.get["bytes"],
    )
