import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import apply_random_edits, make_documents_df, random_text
from weathermart.llm import skew
from weathermart.llm.line_dedup import remove_similar_lines
from weathermart.llm.ngram_join import link_documents
from weathermart.llm.suffix_dedup import remove_repeated_substrings
from weathermart.operators import joins

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows (a third with key 0, a third with a null key), with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 24 = 1 THEN -1 WHEN id % 3 = 1 THEN id END AS key"
    return session.range(NUM_ROWS).selectExpr("id", key_expr)


def count_by_key(df):
    return (
        df.groupBy("key")
        .agg(F.count("*").alias("rows"), F.min("id").alias("first"))
        .filter("first % 5 != 4")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most_hot_keys", [1, skew.MOST_HOT_KEYS])
def test_salted_join_matches_unsalted_join(rows, monkeypatch, how, most_hot_keys):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", most_hot_keys)
    unsalted_df = rows.join(count_by_key(rows).drop("rows"), "key", how)
    salted_df = skew.join_salted(rows, count_by_key(rows), ["key"], "rows", how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_salting_spreads_hot_and_null_keys_across_partitions(rows):
    def max_partition_size(df):
        return max(
            Counter(
                row.task
                for row in df.withColumn("task", F.spark_partition_id()).collect()
            ).values()
        )

    assert (
        max_partition_size(rows.join(count_by_key(rows), "key", "left")) >= NUM_ROWS / 3
    )
    assert (
        max_partition_size(
            skew.join_salted(rows, count_by_key(rows), ["key"], "rows", "left")
        )
        < NUM_ROWS / 10
    )


def test_salted_join_handles_empty_inputs(rows):
    assert skew.join_salted(
        rows.limit(0), count_by_key(rows), ["key"], "rows"
    ).isEmpty()
    assert (
        skew.join_salted(
            rows, count_by_key(rows.limit(0)), ["key"], "rows", "left"
        ).count()
        == NUM_ROWS
    )


OPERATORS = {
    "lines": partial(remove_similar_lines, crowd=8),
    "shingles": partial(link_documents, block_shingles=1500),
    "passages": lambda docs: remove_repeated_substrings(docs, min_bytes=100).drop(
        "kept_bytes"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_unchanged_with_all_keys_salted_and_broadcast_disabled(
    spark, monkeypatch, name
):
    rng = random.Random(0)
    text = random_text(rng, 120)
    texts = [
        *[text] * 20,
        *(apply_random_edits(rng, text, 1 + i % 4) for i in range(30)),
        random_text(rng, 90),
        None,
        "",
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    expected = OPERATORS[name](docs_df).orderBy("doc_id").collect()
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert OPERATORS[name](docs_df).orderBy("doc_id").collect() == expected
