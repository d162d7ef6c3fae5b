import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, random_text
from weathermart.llm.factorisation import FactorisationMachine, SparseRows
from weathermart.llm.quality import fit_quality, score_quality
from weathermart.llm.queries import quality_scores, read_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(9, 3)))
    rows = SparseRows(
        np.array([4, 0, 2, 5, 8, 1]), rng.normal(size=6), np.array([1, 5])
    )
    expected = [
        sum(model.weights[i] * x for i, x in row)
        + sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(row, 2)
        )
        for row in (
            list(zip(rows.features[row_slice], rows.values[row_slice]))
            for row_slice in (slice(1), slice(1, 6))
        )
    ]
    assert model.logits(rows) == pytest.approx(expected)


def test_feature_interactions_learn_xor():
    rows = SparseRows(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.full(4, 2))
    xor_labels = np.array([0, 1, 1, 0])
    model = FactorisationMachine.fit(rows, xor_labels, 4)
    assert model.probabilities(rows) == pytest.approx(xor_labels, abs=0.1)


def test_held_out_error_is_below_half_of_baseline(spark, medium_tables):
    labels_df = read_table(spark, medium_tables, "labels")
    held_out_df = (
        quality_scores(spark, medium_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, base_rate = held_out_df.agg(
        F.avg(F.expr("int(predicted = quality)")), F.avg("quality")
    ).first()
    assert 1 - accuracy < (1 - base_rate) / 2


def test_edge_case_rows_are_scored_by_text_only(spark):
    rng = random.Random(0)
    # Simulate low-quality documents by appending symbols to words.
    docs = [
        (i, random_text(rng, 40).replace(" ", " " if i % 2 else "#$% "))
        for i in range(60)
    ]
    docs += [
        (60, None),
        (61, ""),
        (62, random_text(rng, 150_000)),
        (None, docs[1][1]),
        docs[2],
    ]
    labels = [(i, i % 2) for i in range(40)] + [
        (None, 1),
        (41, None),
        (43, 7),
        (1, 1),
        (999, 0),
    ]
    df = make_documents_df(spark, docs)
    rows = score_quality(
        df, fit_quality(df, spark.createDataFrame(labels, LABELS_SCHEMA), ["part"], 30)
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(docs) and all(0 <= score <= 1 for score in scores.values())
    assert [round(scores[i]) for i in range(40, 60)] == [0, 1] * 10
    assert (scores[60], scores[None]) == (scores[61], scores[1])


@pytest.mark.parametrize("docs", [[], [(1, "some words")]])
def test_model_scores_one_half_without_training_data(spark, docs):
    model = fit_quality(
        make_documents_df(spark, docs), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [
        row.score
        for row in score_quality(make_documents_df(spark, docs), model).collect()
    ] == [0.5] * len(docs)
