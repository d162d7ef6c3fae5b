"""Tests for physical plan properties that matter on a cluster but are not visible in small test results."""

import re

import pytest
from weathermart import queries
from weathermart.plans.stages import extend_facts
from weathermart.queries._inputs import load_history_apps, load_history_days
from weathermart.queries.sql import statement
from weathermart.schemas import FACTS
from weathermart.sources.tables import IncrementalBatch


def test_facts_use_single_broadcast_cross_join_with_no_downstream_shuffle(
    spark, odd_tables, warehouse, capsys
):
    facts_table = warehouse.table(FACTS)
    facts_table.append = lambda df, _bookmarks: df.explain()
    extend_facts(
        IncrementalBatch(load_history_days(spark, odd_tables)),
        load_history_apps(spark, odd_tables),
        facts_table,
    )
    downstream_plan, _ = capsys.readouterr().out.split("BroadcastNestedLoopJoin")
    assert "Exchange" not in downstream_plan
