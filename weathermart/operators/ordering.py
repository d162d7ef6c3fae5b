"""Exact ranks and order statistics for groups of any size.

A window or ``percentile`` processes each group in a single task, which fails when one group holds a third of the
table. Instead, the rows are range-partitioned into equal-sized slices regardless of group boundaries. Each slice is
summed independently, and combining the results needs only one subtotal per group and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.sources.scratch import materialize


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    weight_col: str,
) -> DataFrame:
    """Add ``weight_before``, the total weight of the group's preceding rows, and ``group_weight``, the group total.

    ``group_cols`` must be non-null, and ``order_cols`` must uniquely order the rows within each group.
    """
    # Range boundaries are sampled, so materialize the rows to give both reads below the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )

    subtotal = F.col("subtotal")
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "slice")
        .agg(F.sum(weight_col).alias("subtotal"))
        .select(
            *group_cols,
            "slice",
            (F.sum(subtotal).over(group_window.orderBy("slice")) - subtotal).alias(
                "offset"
            ),
            F.sum(subtotal).over(group_window).alias("group_weight"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(
            "in_slice", F.sum(weight_col).over(cumulative_window) - F.col(weight_col)
        )
        .join(offsets, [*group_cols, "slice"])
        .select(
            *df.columns,
            (F.col("offset") + F.col("in_slice")).alias("weight_before"),
            "group_weight",
        )
    )


def values_at_positions(
    value: Column, weight_col: str, positions: Sequence[Column]
) -> list[Column]:
    """Return aggregates over ``running_total`` output that select a group's values at the given sorted positions.

    ``weight_col`` holds the frequency of each row's value. Positions are zero-based and may reference
    ``group_weight``. An out-of-range position yields null.
    """
    first_position = F.col("weight_before")
    last_position = first_position + F.col(weight_col) - 1
    return [
        F.max(F.when(position.between(first_position, last_position), value))
        for position in positions
    ]


def with_rank(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Add a one-based ``rank_no``. This runs in a single task, so use ``running_total`` to rank large tables."""
    return df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_cols)))


def top_n_with_rank(
    df: DataFrame, order_cols: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows with a one-based ``rank_no``. Only those rows are ranked in a single task."""
    return with_rank(df.orderBy(*order_cols).limit(limit), order_cols)
