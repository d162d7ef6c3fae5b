"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df_from_tuples, values
from weathermart.operators import joins
from weathermart.operators.components import connected_components
from weathermart.operators.joins import fan_out_join, skew_join
from weathermart.operators.ordering import running_total, values_at_positions
from weathermart.operators.picking import first_per_key, last_per_key


@pytest.mark.parametrize(("kind", "other"), [("int", 7), ("string", "x")])
def test_first_and_last_per_key_return_whole_row_including_nulls(spark, kind, other):
    df = make_df_from_tuples(
        spark,
        [(None, 2, other), (None, 1, None), ("k", 3, other)],
        key="string",
        id="int",
        value=kind,
    )
    assert values(first_per_key(df, ["key"], ["id"])) == [
        (None, 1, None),
        ("k", 3, other),
    ]
    assert values(last_per_key(df, ["key"], ["id"])) == [
        (None, 2, other),
        ("k", 3, other),
    ]


@pytest.mark.parametrize(
    "texts",
    [["", 'a "b"', None], ["narrow", "wide" * 500], [str(n) for n in range(1500)]],
    ids=["short list", "wide item", "long list"],
)
def test_fan_out_join_returns_each_combination_once(spark, texts):
    rows = [(n % 3, n // 2) for n in range(12)]
    items = [(n % 2, text) for n, text in enumerate(texts)]
    left = make_df_from_tuples(spark, rows, k="int", n="int")
    right = make_df_from_tuples(spark, items, k="int", item="string")

    assert Counter(
        values(fan_out_join(left, right.drop("k"), ["n"]), "k", "n", "item")
    ) == Counter((k, n, item) for k, n in rows for _, item in items)
    assert Counter(
        values(fan_out_join(left, right, ["n"], on=["k"]), "k", "n", "item")
    ) == Counter((k, n, item) for k, n in rows for item_k, item in items if k == item_k)
    assert fan_out_join(left, right.drop("k").limit(0), ["n"]).isEmpty()


def test_skew_join_uses_salting_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = [
        (n, key) for n, key in enumerate(["hot"] * 3000 + ["rare", "unknown", None])
    ]
    lookup_df = make_df_from_tuples(
        spark, [("hot", 1), ("rare", 2), ("unused", 3)], key="string", value="int"
    )
    input_df = make_df_from_tuples(spark, rows, n="int", key="string").withColumn(
        "extra", F.struct(F.create_map("n", "key"))
    )
    joined_df = skew_join(input_df, lookup_df, ["key"], "left")
    assert values(joined_df, "n", "value") == [
        (n, {"hot": 1, "rare": 2}.get(key)) for n, key in rows
    ]


def test_running_total_accumulates_across_partitions_of_skewed_group(spark):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice("hhhhabc"), value, rng.randint(0, 3)) for value in range(500)
    )
    totals_df = running_total(
        make_df_from_tuples(spark, rows, g="string", v="int", w="int"),
        ["g"],
        [F.desc("v")],
        "w",
    )

    assert values(totals_df) == [
        (
            g,
            v,
            w,
            sum(r[2] for r in rows if r[0] == g and r[1] > v),
            sum(r[2] for r in rows if r[0] == g),
        )
        for g, v, w in rows
    ]


def test_values_at_positions_of_weighted_rows(spark):
    totals_df = running_total(
        make_df_from_tuples(spark, [(30, 1), (10, 2), (20, 3)], v="int", w="int"),
        [],
        ["v"],
        "w",
    )
    result_df = totals_df.agg(
        *values_at_positions(
            F.col("v"), "w", [F.lit(position) for position in range(-1, 7)]
        )
    )
    assert tuple(result_df.first()) == (None, 10, 10, 20, 20, 20, 30, None)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(400, 500)),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    assert values(
        connected_components(make_df_from_tuples(spark, edges, a="bigint", b="bigint"))
    ) == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
