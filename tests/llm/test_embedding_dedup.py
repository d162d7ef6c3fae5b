import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import connected_components
from weathermart.llm.embedding_dedup import link_vectors
from weathermart.llm.lattice import ROOTS, LatticeHash, nearest_points


def collect_vector_links(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return link_vectors(
        df.withColumns({"doc": F.lit("extra"), "vector": F.lit(1)}), **options
    ).collect()


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_similar_vectors(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(size=(500, 8)) * 3
    nearest = nearest_points(points)
    assert len(ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ ROOTS.T <= 1).all()


def test_larger_datasets_use_more_blocks_and_hash_tables():
    small, large = (
        LatticeHash.for_recall(0.9, num_vectors, 0.97) for num_vectors in (10**4, 10**9)
    )
    assert large.blocks > small.blocks and large.tables > small.tables


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalise_vectors(rng.normal(size=(800, 64)))
    perturbed = np.vstack(
        [
            make_similar_vectors(rng, originals[:600], 0.900001),
            make_similar_vectors(rng, originals[600:], 0.899999),
        ]
    )
    vectors = np.vstack([originals, 7 * perturbed])
    expected_counts = (
        normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.9
    ).sum(axis=1) - 1
    actual_counts = np.array(
        [
            row.n_links
            for row in sorted(
                collect_vector_links(spark, list(enumerate(vectors.tolist())))
            )
        ]
    )
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() >= 0.95 * expected_counts.sum() == 0.95 * 1200


def test_dense_clusters_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = normalise_vectors(rng.normal(size=(1, 32))).repeat(200, axis=0)
    cluster = np.vstack(
        [
            make_similar_vectors(rng, centres, 0.995),
            make_similar_vectors(rng, centres, 0.97),
        ]
    )
    chain = np.zeros((12, 32))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(12) / 4), np.sin(np.arange(12) / 4)
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:20], chain, chain[:1], rng.normal(size=(50, 32))])
    )
    is_similar = normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.9
    np.fill_diagonal(is_similar, False)
    ids = list(range(len(vectors)))
    adjacency = [np.flatnonzero(row).tolist() for row in is_similar]
    expected = [
        (i, len(adjacency[i]), min_id, i == min_id)
        for i, min_id in enumerate(connected_components(ids, adjacency))
    ]
    assert (
        sorted(
            map(
                tuple,
                collect_vector_links(
                    spark, list(enumerate(vectors.tolist())), block_vectors=100
                ),
            )
        )
        == expected
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (22, [1.0] * 3),
    ]
    expected = [(i, 0, i, True) for i in [*range(12), 22]] + [
        (i, 3, 20, i == 20) for i in (20, 21, 21, None)
    ]
    assert Counter(
        map(
            tuple,
            collect_vector_links(spark, [*enumerate(invalid_vectors), *valid_rows]),
        )
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_vector_links(spark, []) == []
