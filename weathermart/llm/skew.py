"""Salted joins of rows to their per-key aggregates, for skewed data where one key may hold a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 2048
MOST_HOT_KEYS = 4096

_SALTS_PER_PARTITION = 4


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a materialized lookup table with one row per key, salting the hot keys.

    ``count_col`` is the lookup column with each key's row count. A hot key gets about one salt per ``ROWS_PER_SALT``
    rows, and its lookup row is replicated for each salt. Rows with a null in the join key never match and are spread
    across all partitions. Salts are derived from row content, so task retries are deterministic. The counts affect
    only partition balance, and ``count_col`` is dropped from the result.
    """
    max_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_salts = _salt_count_expr(lookup, on, count_col, max_salts)
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in on))
    salted = rows.withColumn(
        "salt", F.pmod(F.hash("*"), F.when(has_null_key, max_salts).otherwise(n_salts))
    )
    replicated = lookup.drop(count_col).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def _salt_count_expr(
    lookup: DataFrame, on: Sequence[str], count_col: str, max_salts: int
) -> Column:
    """Build an expression for each key's salt count, with the hashes of the hottest keys inlined as literals.

    At most ``MOST_HOT_KEYS`` keys are collected. Any other key holds less than ``1 / MOST_HOT_KEYS`` of the rows.
    """
    key_hash_sql = f"xxhash64({', '.join(on)})"
    hot_keys = (
        lookup.filter(F.col(count_col) > ROWS_PER_SALT)
        .orderBy(F.desc(count_col))
        .limit(MOST_HOT_KEYS)
    )
    required_salts = F.least(
        F.pow(2, F.ceil(F.log2(F.col(count_col) / ROWS_PER_SALT))), F.lit(max_salts)
    ).cast("int")
    tiers = (
        hot_keys.groupBy(required_salts)
        .agg(F.collect_list(F.expr(key_hash_sql)))
        .collect()
    )
    cases = (
        F.when(
            F.expr(f"{key_hash_sql} IN ({', '.join(f'{h}L' for h in hashes)})"), n_salts
        )
        for n_salts, hashes in tiers
    )
    return F.coalesce(*cases, F.lit(1))
