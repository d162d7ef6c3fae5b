"""Incrementally aggregate a stream of facts into the mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from weathermart.operators.facts import fact_rejection_reason
from weathermart.operators.mart import (
    TOTAL_COLUMNS,
    merge_totals,
    aggregate_fact_totals,
    insights_from_totals,
)
from weathermart.schemas import FACT_HISTORY, FACTS, MART, MART_KEY, TableSpec
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.tables import Warehouse, collect_distinct_dates
from weathermart.streaming.batches import append_idempotent, for_each_batch

REJECTED_FACTS = FACT_HISTORY.variant("rejected_facts", verdict="string")
MART_TOTALS = TableSpec("mart_totals", TOTAL_COLUMNS, MART_KEY)


def build_mart_writer(
    facts: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that updates the mart, quarantining invalid facts and skipping keys that already exist.

    Valid facts are merged into running totals, from which the entire mart is derived. Every row therefore reflects
    the latest baseline, and historical facts are rescanned only if another job has rewritten some of them.
    """

    def update_mart(batch_df: DataFrame, batch_id: int) -> None:
        mart = warehouse.table(MART)
        totals = warehouse.table(MART_TOTALS)
        fact_table = warehouse.table(FACTS)
        flagged_df = batch_df.withColumn("verdict", fact_rejection_reason())
        append_idempotent(
            warehouse.table(REJECTED_FACTS),
            flagged_df.filter(F.col("verdict").isNotNull()),
            batch_id,
        )
        fact_table.insert_missing(
            batch_df.filter(fact_rejection_reason().isNull()),
            collect_distinct_dates(batch_df),
            order=["created_at", "id"],
        )
        if changes := fact_table.news_for(totals):
            partial_totals = (
                [totals.read(), aggregate_fact_totals(changes.rows)]
                if changes.only_additions
                else [aggregate_fact_totals(fact_table.read())]
            )
            totals.replace(
                merge_totals(reduce(DataFrame.unionByName, partial_totals)),
                bookmarks=changes.bookmarks,
            )
        mart.upsert(insights_from_totals(totals.read(), settings))

    return for_each_batch(facts, warehouse, "mart", update_mart)
