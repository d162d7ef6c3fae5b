"""Deduplication helpers that keep one row per key.

These use aggregations rather than window functions: partial aggregation runs before the shuffle, so even a heavily
skewed key sends only one row per task to its reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_cols``, which must be non-null and unique within each key."""
    return _select_per_key(df, key_cols, order_cols, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_cols``, which must be non-null and unique within each key."""
    return _select_per_key(df, key_cols, order_cols, F.max_by)


def _select_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_dtypes = {name: dtype for name, dtype in df.dtypes if name not in key_cols}
    grouped = df.groupBy(*key_cols)
    if len(order_cols) == 1 and "string" not in value_dtypes.values():
        # With only fixed-width values in the aggregation buffer, Spark uses hash aggregation instead of sorting.
        return grouped.agg(
            *(agg_func(name, order_cols[0]).alias(name) for name in value_dtypes)
        ).select(df.columns)
    deduplicated = grouped.agg(
        agg_func(F.struct(*value_dtypes), F.struct(*order_cols)).alias("picked")
    )
    return deduplicated.select(*key_cols, "picked.*").select(df.columns)
