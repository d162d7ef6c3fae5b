import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    connected_components,
    apply_random_edits,
    make_documents_df,
    random_text,
)
from weathermart.llm.jaccard import JaccardThreshold
from weathermart.llm.ngram_join import link_documents
from weathermart.llm.set_relations import SetIndex


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def matches(sets, percent):
    return [
        [
            j
            for j, right in enumerate(sets)
            if i != j
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ]
        for i, left in enumerate(sets)
    ]


def make_edge_case_corpus():
    rng = random.Random(0)
    footer, texts = random_text(rng, 30), []
    for _ in range(25):
        original = f"{random_text(rng, rng.randrange(3, 200))} {footer}"
        texts += [
            apply_random_edits(rng, original, rng.randrange(5))
            for _ in range(rng.choice([1, 2, 3, 40]))
        ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    long_text = random_text(rng, 120_000)
    texts += [long_text, apply_random_edits(rng, long_text, 900), None, None, "", " \n"]
    texts += ["One two", "one\tTWO ", "two one", "É", "é", "a " * 50]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (7, texts[7]),
        (8, texts[100]),
        (None, texts[9]),
        (None, "alone here"),
        (-5, texts[20]),
    ]


@pytest.mark.parametrize("block_shingles", [300_000, 2000])
def test_links_and_components_match_brute_force(spark, block_shingles):
    docs = make_edge_case_corpus()
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [shingles(text) for _, text in docs]
    adjacency = matches(shingle_sets, 80)
    expected = zip(
        ids,
        map(len, shingle_sets),
        connected_components(ids, adjacency),
        map(len, adjacency),
    )
    actual = link_documents(
        make_documents_df(spark, docs), block_shingles=block_shingles
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_similarity_threshold_is_inclusive(spark):
    docs = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h"),
        (3, "k l m n o p q r"),
        (4, "k l m n o p q"),
    ]
    actual = link_documents(make_documents_df(spark, docs)).orderBy("doc_id").collect()
    assert list(map(tuple, actual)) == [
        (1, 5, 1, 1),
        (2, 4, 1, 1),
        (3, 4, 3, 0),
        (4, 3, 4, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_documents(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [30, 60, 80, 100])
def test_local_join_matches_brute_force_on_dense_sets(percent):
    rng = random.Random(percent)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(300)]
    index = SetIndex(
        [np.array(sorted(items)) for items in sets],
        np.array(list(map(len, sets))),
        JaccardThreshold(percent),
    )
    assert {i: neighbours.tolist() for i, neighbours in index.answers()} == dict(
        enumerate(matches(sets, percent))
    )


def test_near_duplicates_share_one_index_probe(monkeypatch):
    index = SetIndex(
        [np.delete(np.arange(50), i) for i in range(40)],
        np.full(40, 49),
        JaccardThreshold(80),
    )
    probes, original_candidates = [], index.candidates
    monkeypatch.setattr(
        index,
        "candidates",
        lambda probe: probes.append(probe) or original_candidates(probe),
    )
    assert [len(neighbours) for _, neighbours in index.answers()] == [39] * 40
    assert probes == [0]
