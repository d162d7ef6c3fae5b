import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import apply_random_edits, make_documents_df, random_text
from weathermart.llm import suffix_runs
from weathermart.llm.suffix_dedup import remove_repeated_substrings
from weathermart.llm.suffix_runs import front_code, merge_runs, read_run, sort_run


def brute_force_suffix_dedup(docs, window):
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, tuple((span[0], span[-1] + 1) for span in spans), kept_bytes)
        )
    return Counter(results)


def collect_results(df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in df.collect()
    )


def make_edge_case_corpus(window):
    rng = random.Random(window)
    passage = random_text(rng, window // 2 + 5)
    docs = []
    for i in range(80):
        start = rng.randrange(len(passage) // 2)
        excerpt = passage[
            start : start + rng.randrange(window * 3 // 4, window * 5 // 4)
        ]
        docs.append(
            (
                i,
                random_text(rng, rng.randrange(40))
                + excerpt
                + random_text(rng, rng.randrange(40)),
            )
        )
    long_text = random_text(rng, 12_000)
    duplicate_text = random_text(rng, 100)
    docs += [
        (100, long_text),
        (101, apply_random_edits(rng, long_text, 150)),
        (102, "a" * window),
        (103, "b" * (window + 1)),
    ]
    docs += [
        (104, "<" + "xyz" * 30_000 + ">"),
        (105, None),
        (106, ""),
        (107, duplicate_text),
        (107, duplicate_text),
        (107, "other"),
    ]
    docs += [(None, passage[:window]), (None, random_text(rng, 90))]
    return docs + [
        (200 + i, "".join(rng.choices("01", [30, 1], k=600))) for i in range(6)
    ]


@pytest.mark.parametrize(
    ("window", "crowd"), [(400, 20_000), (400, 2), (50, 5), (9, 3)]
)
def test_suffix_dedup_matches_brute_force(spark, window, crowd):
    docs = make_edge_case_corpus(window)
    assert collect_results(
        remove_repeated_substrings(make_documents_df(spark, docs), window, crowd)
    ) == brute_force_suffix_dedup(docs, window)


def test_respects_min_repeat_length_and_utf8_boundaries(spark):
    rng = random.Random(1)
    short_repeat, boundary_prefix = (
        "".join(rng.choices("abcdefgh", k=399)) for _ in range(2)
    )
    docs = [
        (1, f"1{short_repeat}2"),
        (2, f"3{short_repeat}4"),
        (3, f"5{boundary_prefix}é!"),
        (4, f"6{boundary_prefix}è?"),
        (5, None),
    ]
    rows = (
        remove_repeated_substrings(make_documents_df(spark, docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == [docs[0][1], docs[1][1], "5!", "6?", None]
    assert (rows[2].kept_bytes, rows[2].row) == (b"5\xa9!", "extra")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


@given(
    st.lists(
        st.lists(st.text("ab", max_size=6).map(str.encode), max_size=8), max_size=7
    )
)
def test_merging_front_coded_runs_matches_full_sort(groups):
    encoded_runs = [
        front_code(sort_run((suffix, suffix[::-1]) for suffix in group))
        for group in groups
    ]
    expected = sort_run((suffix, suffix[::-1]) for group in groups for suffix in group)
    assert list(merge_runs([read_run(run) for run in encoded_runs])) == list(expected)


def test_merge_scans_common_prefix_once_per_run(monkeypatch):
    prefix, bytes_compared = b"p" * 1000, []
    runs = [
        list(sort_run((prefix + bytes([i]), b"") for i in range(start, 200, 4)))
        for start in range(4)
    ]
    original_common_prefix = suffix_runs.common_prefix

    def common_prefix_spy(left, right, known=0):
        bytes_compared.append(original_common_prefix(left, right, known) - known)
        return known + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs([iter(run) for run in runs]))) == 200
    assert sum(bytes_compared) == 3 * len(prefix)
    assert len(front_code(runs[0])) < 2 * len(prefix)
