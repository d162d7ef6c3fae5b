import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import apply_random_edits, make_documents_df, random_text
from tests.llm.test_ngram_join import shingles
from weathermart.llm.fingerprints import MinHash, with_fingerprints


@pytest.mark.parametrize(("bits", "words"), [(4, 12), (4, 80), (4, 1500), (1, 300)])
def test_similarity_is_unbiased_jaccard_estimate(spark, bits, words):
    rng = random.Random(words)
    minhash = MinHash(bits=bits)
    texts = [random_text(rng, words) for _ in range(100)]
    pairs_df = spark.createDataFrame(
        [(text, apply_random_edits(rng, text, words // 12)) for text in texts],
        "a string, b string",
    )
    scored_df = pairs_df.select(
        "a",
        "b",
        minhash.similarity(
            minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))
        ),
    )
    errors = [
        estimate - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b, estimate in scored_df.collect()
    ]
    assert abs(mean(errors)) < 0.02
    assert mean(map(abs, errors)) < 0.06


@pytest.mark.parametrize("words", [1, 9, 60, 3000])
def test_bins_store_low_bits_of_min_hash_and_empty_bins_are_densified(spark, words):
    minhash = MinHash(bins=64, bits=16)
    docs_df = make_documents_df(spark, [(1, random_text(random.Random(0), words))])
    hashes, fingerprint = docs_df.select(
        minhash.shingle_hashes(F.col("text")), minhash.fingerprint(F.col("text"))
    ).first()
    minima = {
        (hash_value >> 58) + 32: hash_value
        for hash_value in sorted(hashes, reverse=True)
    }
    bin_values = [
        int(fingerprint[i : i + 4], 16) for i in range(0, len(fingerprint), 4)
    ]
    assert len(bin_values) == 64 and all(
        bin_values[bin_id] == min_hash & 0xFFFF for bin_id, min_hash in minima.items()
    )
    candidates = [
        (min_hash, bin_id) for min_hash in minima.values() for bin_id in range(64)
    ]
    densified_df = spark.createDataFrame(candidates, "lowest long, bin int").selectExpr(
        "bin", "xxhash64(lowest, bin) & 65535"
    )
    assert {pair for pair in enumerate(bin_values) if pair[0] not in minima} <= set(
        map(tuple, densified_df.collect())
    )


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark):
    long_text = random_text(random.Random(0), 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (None, "two\twords"),
        (5, long_text),
        (5, long_text),
        (6, "two"),
    ]
    actual = {
        (row.doc_id, row.fingerprint)
        for row in with_fingerprints(make_documents_df(spark, docs)).collect()
    }
    by_id = dict(actual)
    assert len(actual) == 7 and len(set(by_id.values())) == 4
    assert by_id[1] == by_id[2] == by_id[3] and by_id[4] == by_id[None]
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
    plan = (
        with_fingerprints(spark.range(1).select(F.hex("id").alias("text")))
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan and "Exchange" not in plan
