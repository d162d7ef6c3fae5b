"""Test the built-in corpus queries against plain Python reference results on small synthetic tables."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import test_line_dedup, test_suffix_dedup
from tests.llm.corpus import apply_random_edits, make_documents_df, random_text
from weathermart.llm import queries
from weathermart.llm.bpe import vocabulary_path

RNG = random.Random(3)
LONG_TEXT = random_text(RNG, 1500)
DOCS = list(
    enumerate(
        [
            LONG_TEXT,
            apply_random_edits(RNG, LONG_TEXT, 12),
            None,
            "",
            "a\n\nA",
            *(random_text(RNG, 9) for _ in range(20)),
        ]
    )
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    make_documents_df(spark, DOCS).withColumn(
        "n_chars", F.length("text")
    ).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in DOCS
    ]


def rows(df):
    return sorted(map(tuple, df.collect()))


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_repeated_passages(spark, tables):
    assert rows(queries.repeated_passages(spark, tables)) == [
        (
            doc_id,
            size := len((DOCS[doc_id][1] or "").encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in test_suffix_dedup.brute_force_suffix_dedup(
            DOCS, 400
        )
    ]


def test_deduplicated_lines(spark, tables):
    expected = test_line_dedup.brute_force_line_dedup(DOCS, 80).items()
    assert rows(queries.deduplicated_lines(spark, tables)) == [
        (doc_id, len(result[0]), *result) for doc_id, result in expected
    ]


def test_token_round_trip(spark, tables, token_ids):
    assert rows(queries.token_round_trip(spark, tables)) == [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text or ""))
        for (doc_id, text), ids in zip(DOCS, token_ids)
    ]


def test_packed_pieces(spark, tables, token_ids):
    chunks = rows(queries.packed_pieces(spark, tables))
    assert sum(chunk[2] for chunk in chunks) == sum(len(ids) + 1 for ids in token_ids)
    for doc_id, start, length, checksum, *_ in chunks:
        assert checksum == zlib.crc32(
            np.array([*token_ids[doc_id], 1][start : start + length], "<u4")
        )


def test_held_out_labels_do_not_leak_into_quality_scores(spark, tables):
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in DOCS]
    results = []
    for held_out_label in (0, 1):
        labels = [
            (doc_id, held_out_label if held_out[doc_id] else doc_id % 2)
            for doc_id, _ in DOCS
        ]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
            f"{tables}/labels.parquet", "overwrite"
        )
        results.append(rows(queries.quality_scores(spark, tables)))
    assert any(held_out) and results[0] == results[1]
    assert all(
        is_held_out == held_out[doc_id] and predicted == (score >= 0.3)
        for doc_id, is_held_out, score, predicted in results[0]
    )
