"""Helpers for building document keys and joining results back to the input rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids are not guaranteed to be unique, so ``variant`` distinguishes different texts with the same id.
DOC_KEY = ["doc", "variant"]
DOC_KEY_FIELDS = [("doc", pa.int64()), ("variant", pa.int32())]
NULL_ID_SENTINEL = 2**63 - 1


def sortable_id(col_name: str) -> Column:
    """Cast an id column to long, replacing nulls with a sentinel that sorts last."""
    return F.coalesce(F.col(col_name).cast("long"), F.lit(NULL_ID_SENTINEL))


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the composite document key and the given columns."""
    return docs.select(
        sortable_id("doc_id").alias("doc"), F.hash("text").alias("variant"), *columns
    )


def join_result_column(docs: DataFrame, results: DataFrame, col_name: str) -> DataFrame:
    """Left join ``col_name`` from ``results`` (one row per key) onto the documents. Unmatched documents get null."""
    joined = select_with_key(docs, F.struct("*").alias("row")).join(
        results, DOC_KEY, "left"
    )
    return joined.select(
        F.col("row").withField(col_name, F.col(col_name)).alias("row")
    ).select("row.*")


def nest_input_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns, nesting the full row in ``given`` so that results cannot overwrite it."""
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("given"))
