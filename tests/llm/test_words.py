from hypothesis import given
from hypothesis import strategies as st

from weathermart.llm.words import hash_words

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\t", "\r", "\n", "\0", "\xa0", "a", "A", "É", "é", "abcdefgh", "x" * 31]
)


@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=30).map(
            lambda fragments: "".join(fragments).encode()
        ),
        max_size=6,
    )
)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    expected = [word for text in texts for word in text.lower().split()]
    hashes, lengths, word_counts = hash_words(texts)
    assert word_counts.tolist() == [len(text.split()) for text in texts]
    assert lengths.tolist() == list(map(len, expected))
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))
