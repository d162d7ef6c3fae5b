import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, random_text
from weathermart.llm import bpe

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "\u2028",
    "'s",
    "'ll",
    "a",
    "the",
    "0",
    "-",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.Vocabulary(bpe.vocabulary_path()))


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=20
    ).map("".join)
)
def test_token_ids_match_reference_on_arbitrary_text(library, encoder, text):
    assert (
        np.frombuffer(encoder.encode(text), "<u4").tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_token_ids_match_reference_on_concatenated_tokens(library, encoder):
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(
            library.decode([rng.randrange(50_000)]).strip() * rng.randint(1, 3)
            for _ in range(4)
        )
        assert (
            np.frombuffer(encoder.encode(text), "<u4").tolist()
            == library.encode(text).ids
        )


@pytest.mark.parametrize(
    "there_and_back", [bpe.round_trip, lambda docs: bpe.decode(bpe.encode(docs))]
)
def test_round_trip_preserves_documents(spark, library, there_and_back):
    long_text = random_text(random.Random(0), 30_000)
    docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "a" * 50_001),
        (None, "日本語 🙂<|endoftext|> x"),
        (5, "hi"),
        (5, "hi"),
    ]
    rows = there_and_back(make_documents_df(spark, docs)).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            library.encode(row.text or "").ids,
            row.text or "",
        )
    assert there_and_back(make_documents_df(spark, [])).collect() == []


def test_decode_tolerates_invalid_token_ids(spark, library):
    partial_char_ids = library.encode("🙂").ids[:1]
    df = spark.createDataFrame(
        [(None,), ([64, None, -1, 99_999, 65],), (partial_char_ids,)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(df).collect()] == [
        None,
        "ab",
        library.decode(partial_char_ids),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(bpe.vocabulary_path("word_bpe_49k.json"))
