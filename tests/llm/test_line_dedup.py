import random

import pytest

from tests.llm.corpus import apply_random_edits, make_documents_df, random_text
from weathermart.llm import line_dedup
from weathermart.llm.line_dedup import remove_similar_lines


def brute_force_line_dedup(docs, percent):
    seen, results = [], {}
    for doc_id, text in docs:
        removed_indices, kept_lines = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            words = set(line.encode().lower().split())
            if words and any(
                100 * len(words & other) >= percent * len(words | other)
                for other in seen
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen.append(words)
        results[doc_id] = removed_indices, (
            None if text is None else "\n".join(kept_lines)
        )
    return results


@pytest.mark.parametrize(
    ("percent", "crowd", "counter_bits"), [(80, 1000, 22), (80, 8, 22), (55, 30, 6)]
)
def test_line_dedup_matches_brute_force(spark, percent, crowd, counter_bits):
    rng = random.Random(crowd)
    originals = [
        random_text(rng, rng.randrange(1, 60), rng.choice([12, 5000]))
        for _ in range(150)
    ]
    lines = [
        apply_random_edits(
            rng, rng.choice(originals[: rng.choice([2, 150])]), rng.randrange(9)
        )
        for _ in range(900)
    ]
    long_line = random_text(rng, 3000)
    lines += [
        "",
        " ",
        "",
        long_line,
        apply_random_edits(rng, long_line, 100),
        *(random_text(rng, 8, 12) for _ in range(100)),
    ]
    rng.shuffle(lines)
    docs = [
        *enumerate("\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)),
        (500, None),
        (501, ""),
    ]
    rows = remove_similar_lines(
        make_documents_df(spark, docs), percent, crowd, counter_bits
    ).collect()
    assert {
        row.doc_id: (row.removed_lines, row.kept_text) for row in rows
    } == brute_force_line_dedup(docs, percent)


def test_handles_threshold_boundary_null_ids_and_duplicate_rows(spark):
    text = "a b c d e\n\nk l m n\nE D C B A"
    docs = [(None, "k l m n\nnew"), (1, text), (1, text), (2, "a b c d\n\nk l m")]
    rows = (
        remove_similar_lines(make_documents_df(spark, docs)).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in rows] == [
        "new",
        "a b c d e\n\nk l m n",
        "a b c d e\n\nk l m n",
        "\nk l m",
    ]
    assert {row.home for row in rows} == {"extra"}


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_is_unchanged(spark, docs):
    rows = (
        remove_similar_lines(make_documents_df(spark, docs)).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.kept_text) for row in rows] == docs


@pytest.fixture
def verified(monkeypatch):
    """Record the number of line replicas (one per line and bucket) in each verification pass."""
    replica_counts = []
    original_verify = line_dedup._verify

    def verify_spy(lines_df, *args):
        replica_counts.append(sum(len(row.homes) for row in lines_df.collect()))
        return original_verify(lines_df, *args)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    return replica_counts


@pytest.mark.parametrize("crowd", [1, 20])
def test_lines_sharing_only_frequent_words_are_pruned_before_verification(
    spark, verified, crowd
):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(80)]
    lines = [" ".join(rng.sample(words, 20)) for _ in range(1200)]
    lines += [line.rsplit(" ", 1)[0] for line in lines[:20]]
    docs = list(enumerate(lines))
    rows = remove_similar_lines(make_documents_df(spark, docs), crowd=crowd).collect()
    assert {
        row.doc_id: (row.removed_lines, row.kept_text) for row in rows
    } == brute_force_line_dedup(docs, 80)
    assert sum(verified) < 100


def test_long_lines_in_many_buckets_are_verified_in_multiple_passes(
    spark, verified, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_FEWEST_PASS_BYTES", 1 << 20, raising=False)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    lines = [" ".join(rng.sample(words, 500)) for _ in range(60)]
    docs = list(enumerate(lines + [line.rsplit(" ", 30)[0] for line in lines[:5]]))
    rows = remove_similar_lines(make_documents_df(spark, docs)).collect()
    assert {
        row.doc_id: (row.removed_lines, row.kept_text) for row in rows
    } == brute_force_line_dedup(docs, 80)
    assert max(verified) < 0.9 * sum(verified)
